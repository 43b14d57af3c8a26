-- Each click numbered per user, ad and UTC day by ts, province, city (nulls first):
-- 1..100 accepted, 101 warning, later blocked.
SELECT user_id, ad_id, province, city, ts,
       CASE WHEN n <= 100 THEN 'accepted' WHEN n = 101 THEN 'warning' ELSE 'blocked' END AS status
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, epoch_us(ts) // 86400000000
                                 ORDER BY ts, province NULLS FIRST, city NULLS FIRST) AS n
    FROM ad_clicks
)
