-- In arrival (seq) order per user: a 'fail' right after a 'fail' whose ts it
-- precedes by less than 2 seconds (no lower bound).
WITH e AS (
    SELECT seq, user_id, trim(event_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS etype, ts FROM login_events
), l AS (
    SELECT *, lag(etype) OVER w AS prev_etype, lag(ts) OVER w AS prev_ts
    FROM e WINDOW w AS (PARTITION BY user_id ORDER BY seq)
)
SELECT user_id, prev_ts AS first_fail_ts, ts AS last_fail_ts, seq, 'login fail in 2 seconds.' AS message
FROM l
WHERE etype = 'fail' AND prev_etype = 'fail' AND epoch_us(ts) < epoch_us(prev_ts) + 2000000
