WITH numbered AS (
  SELECT user_id, ad_id, ts, row_number() OVER (PARTITION BY user_id, ad_id, ts::DATE ORDER BY ts) AS number FROM ad_clicks
), accepted AS (
  SELECT * FROM numbered WHERE number <= 100
), buys AS (
  SELECT row_number() OVER () AS buy, user_id, ts FROM user_behavior WHERE trim(behavior) = 'buy'
), credited AS (
  SELECT buy, user_id, arg_max(ad_id, (a.ts, -ad_id)) AS ad_id
  FROM buys JOIN accepted a USING (user_id)
  WHERE a.ts <= buys.ts AND buys.ts < a.ts + INTERVAL 24 HOUR GROUP BY buy, user_id
)
SELECT ad_id, clicks, coalesce(purchases, 0) AS purchases, coalesce(buyers, 0) AS buyers
FROM (SELECT ad_id, count(*) AS clicks FROM accepted GROUP BY ad_id)
LEFT JOIN (SELECT ad_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers FROM credited GROUP BY ad_id) USING (ad_id)
