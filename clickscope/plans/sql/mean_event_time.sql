-- Mean page-view time (epoch seconds) per item and 1-hour window sliding every 5 minutes.
WITH pv AS (
    SELECT item_id, epoch_us(ts) AS us, epoch_us(ts) // 300000000 AS pane
    FROM user_behavior
    WHERE trim(behavior, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = 'pv'
)
SELECT to_timestamp((pane - i) * 300) AS window_start,
       to_timestamp((pane - i) * 300 + 3600) AS window_end,
       item_id,
       avg(us / 1000000.0)::DOUBLE AS mean_ts
FROM pv, range(0, 12) AS r(i)
GROUP BY ALL
