-- Accepted clicks (first 100 per user, ad and UTC day) per stripped province
-- in each 1-hour window sliding every 5 seconds.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, epoch_us(ts) // 86400000000
                                 ORDER BY ts, province NULLS FIRST, city NULLS FIRST) AS n
    FROM ad_clicks
), accepted AS (
    SELECT trim(province, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS province,
           epoch_us(ts) // 5000000 AS pane
    FROM numbered WHERE n <= 100
)
SELECT to_timestamp((pane - i) * 5) AS window_start, to_timestamp((pane - i) * 5 + 3600) AS window_end,
       province, count(*) AS clicks
FROM accepted, range(0, 720) AS r(i)
GROUP BY ALL
