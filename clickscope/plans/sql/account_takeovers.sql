WITH typed AS (
  SELECT *, trim(event_type) AS etype, lag(trim(event_type)) OVER w AS before, ts - lag(ts) OVER w AS gap
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
), numbered AS (
  SELECT *, sum(CASE WHEN before = 'fail' AND gap < INTERVAL 2 SECOND THEN 0 ELSE 1 END)
              OVER (PARTITION BY user_id ORDER BY ts, seq) AS run
  FROM typed
), runs AS (
  SELECT user_id, run, min(ts) AS first_fail_ts, count(*) FILTER (etype = 'fail') AS fails
  FROM numbered GROUP BY user_id, run
)
SELECT seq, user_id, ip, first_fail_ts, ts AS success_ts, fails
FROM numbered JOIN runs USING (user_id, run)
WHERE etype = 'success' AND fails >= 2
