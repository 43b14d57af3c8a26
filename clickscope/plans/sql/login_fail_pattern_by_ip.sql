-- In event-time (ts, seq) order per client address: two adjacent failures less than 2 seconds apart.
WITH e AS (
    SELECT seq, user_id, ip, trim(event_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS etype, ts FROM login_events WHERE ip IS NOT NULL
), l AS (
    SELECT *, lag(etype) OVER w AS prev_etype, lag(ts) OVER w AS prev_ts, lag(user_id) OVER w AS prev_user
    FROM e WINDOW w AS (PARTITION BY ip ORDER BY ts, seq)
)
SELECT ip, prev_user AS first_user_id, user_id AS last_user_id, prev_ts AS first_fail_ts,
       ts AS last_fail_ts, seq
FROM l
WHERE etype = 'fail' AND prev_etype = 'fail' AND epoch_us(ts) < epoch_us(prev_ts) + 2000000
