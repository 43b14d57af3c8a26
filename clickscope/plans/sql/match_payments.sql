-- Every payment (order event with a non-empty tx_id) and receipt with the same
-- tx_id whose times are within 5 seconds, bounds included.
SELECT p.tx_id, p.order_id, p.ts AS pay_ts, r.pay_channel, r.ts AS receipt_ts
FROM order_events p JOIN receipts r
  ON p.tx_id = r.tx_id AND abs(epoch_us(r.ts) - epoch_us(p.ts)) <= 5000000
WHERE p.tx_id IS NOT NULL AND p.tx_id <> ''
