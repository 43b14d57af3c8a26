-- Per order: outcome, first pay time and its tx_id, and the earliest receipt
-- for that tx_id within 5 seconds of the pay.
WITH e AS (
    SELECT order_id, trim(event_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS etype, tx_id, ts FROM order_events
), f AS (
    SELECT order_id, min(ts) FILTER (WHERE etype = 'create') AS c, min(ts) FILTER (WHERE etype = 'pay') AS p
    FROM e GROUP BY order_id
), t AS (
    SELECT f.order_id, f.c, f.p,
           (SELECT min(e.tx_id) FROM e WHERE e.order_id = f.order_id AND e.etype = 'pay' AND e.ts = f.p
                AND e.tx_id IS NOT NULL AND e.tx_id <> '') AS tx_id
    FROM f
)
SELECT order_id,
       CASE WHEN c IS NULL THEN 'paid_without_create'
            WHEN p IS NULL THEN 'unpaid'
            WHEN p < c THEN 'paid_without_create'
            WHEN epoch_us(p) < epoch_us(c) + 900000000 THEN 'paid'
            ELSE 'paid_late' END AS status,
       c AS create_ts, p AS pay_ts, tx_id,
       (SELECT min(r.ts) FROM receipts r WHERE r.tx_id = t.tx_id AND abs(epoch_us(r.ts) - epoch_us(t.p)) <= 5000000) AS receipt_ts,
       (SELECT min(r.ts) FROM receipts r WHERE r.tx_id = t.tx_id AND abs(epoch_us(r.ts) - epoch_us(t.p)) <= 5000000) IS NOT NULL AS settled
FROM t
