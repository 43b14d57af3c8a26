-- One outcome per order from its earliest create c and earliest pay p.
WITH f AS (
    SELECT order_id,
           min(ts) FILTER (WHERE trim(event_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = 'create') AS c,
           min(ts) FILTER (WHERE trim(event_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = 'pay') AS p
    FROM order_events GROUP BY order_id
)
SELECT order_id,
       CASE WHEN c IS NULL THEN 'paid_without_create'
            WHEN p IS NULL THEN 'unpaid'
            WHEN p < c THEN 'paid_without_create'
            WHEN epoch_us(p) < epoch_us(c) + 900000000 THEN 'paid'
            ELSE 'paid_late' END AS status,
       c AS create_ts, p AS pay_ts
FROM f
