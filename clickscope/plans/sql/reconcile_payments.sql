-- Matched payment-receipt pairs within 5 seconds, plus unmatched payments and receipts.
WITH p AS (
    SELECT tx_id, order_id, ts AS pay_ts FROM order_events WHERE tx_id IS NOT NULL AND tx_id <> ''
)
SELECT coalesce(p.tx_id, r.tx_id) AS tx_id, p.order_id, p.pay_ts, r.pay_channel, r.ts AS receipt_ts,
       CASE WHEN p.tx_id IS NULL THEN 'unmatched_receipt'
            WHEN r.tx_id IS NULL THEN 'unmatched_pay' ELSE 'matched' END AS status
FROM p FULL OUTER JOIN receipts r
  ON p.tx_id = r.tx_id AND abs(epoch_us(r.ts) - epoch_us(p.pay_ts)) <= 5000000
