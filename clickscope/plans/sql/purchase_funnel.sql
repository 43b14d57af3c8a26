WITH steps AS (
  SELECT user_id, category_id, trim(behavior) AS step, ts FROM user_behavior WHERE category_id IS NOT NULL
), v AS (
  SELECT user_id, category_id, min(ts) AS v FROM steps WHERE step = 'pv' GROUP BY ALL
), c AS (
  SELECT user_id, category_id, min(ts) AS c FROM steps JOIN v USING (user_id, category_id)
  WHERE step = 'cart' AND ts >= v GROUP BY ALL
), b AS (
  SELECT user_id, category_id, min(ts) AS b FROM steps JOIN c USING (user_id, category_id)
  WHERE step = 'buy' AND ts >= c GROUP BY ALL
)
SELECT category_id, count(v) AS viewers, count(c) AS carters, count(b) AS buyers
FROM v LEFT JOIN c USING (user_id, category_id) LEFT JOIN b USING (user_id, category_id)
GROUP BY category_id
