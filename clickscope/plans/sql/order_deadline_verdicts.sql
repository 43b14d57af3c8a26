-- One verdict per created order (not paid before its create) at c + 15 minutes.
WITH f AS (
    SELECT order_id,
           min(ts) FILTER (WHERE trim(event_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = 'create') AS c,
           min(ts) FILTER (WHERE trim(event_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = 'pay') AS p
    FROM order_events GROUP BY order_id
)
SELECT order_id, c + INTERVAL 15 MINUTE AS deadline,
       coalesce(p < c + INTERVAL 15 MINUTE, false) AS paid,
       CASE WHEN coalesce(p < c + INTERVAL 15 MINUTE, false) THEN 'order payed successfully'
            ELSE 'order payed fail' END AS message
FROM f
WHERE c IS NOT NULL AND (p IS NULL OR p >= c)
