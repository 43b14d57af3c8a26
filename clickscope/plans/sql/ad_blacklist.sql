-- The 101st click of each user, ad and UTC day, as a blacklist warning.
SELECT user_id, ad_id, ts, 'Click Over 100 times today.' AS message
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, epoch_us(ts) // 86400000000
                                 ORDER BY ts, province NULLS FIRST, city NULLS FIRST) AS n
    FROM ad_clicks
)
WHERE n = 101
