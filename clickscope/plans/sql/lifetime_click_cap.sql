WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id ORDER BY ts, province NULLS FIRST, city NULLS FIRST) AS number
  FROM ad_clicks
)
SELECT user_id, ad_id, min(ts) AS warned_ts, count(*) AS dropped_clicks, 'Click Over 100 times today.' AS message
FROM numbered WHERE number > 100 GROUP BY user_id, ad_id
