WITH steps AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
  FROM user_behavior WINDOW w AS (PARTITION BY user_id ORDER BY ts)
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY ts, begins DESC ROWS UNBOUNDED PRECEDING) AS visit FROM steps
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (trim(behavior) = 'pv') AS views,
       count(*) FILTER (trim(behavior) = 'buy') AS purchases
FROM numbered GROUP BY user_id, visit
