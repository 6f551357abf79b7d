-- Each paid payment with the finished refunds of the 60 days after it.
WITH objects AS (
  SELECT unnest(from_json(body, '[{"payment_id":"VARCHAR","amount":"DECIMAL(18,2)","status":"VARCHAR","source":"VARCHAR","paid_at":"VARCHAR"}]'), recursive := true)
  FROM payment_files
  WHERE (file_name LIKE 'payme\_%.json' ESCAPE '\' OR file_name LIKE 'click\_%.json' ESCAPE '\')
    AND coalesce(json_type(TRY_CAST(body AS JSON)) = 'ARRAY', false)
),
paid AS (
  SELECT DISTINCT payment_id,
    CASE WHEN regexp_full_match(paid_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         THEN TRY_CAST(replace(paid_at, 'T', ' ') AS TIMESTAMP) END AS paid_at,
    CAST(CASE WHEN source = 'payme' THEN amount * 0.01 ELSE amount END AS DECIMAL(18,2)) AS amount_uzs
  FROM objects WHERE status = 'paid' AND payment_id IS NOT NULL
),
back AS (
  SELECT DISTINCT refund_id, payment_id,
    CASE WHEN regexp_full_match(refunded_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         THEN TRY_CAST(replace(refunded_at, 'T', ' ') AS TIMESTAMP) END AS refunded_at,
    CAST(CASE WHEN source = 'payme' THEN amount * 0.01 ELSE amount END AS DECIMAL(18,2)) AS refunded_uzs
  FROM payment_refunds WHERE status = 'done'
)
SELECT p.payment_id, p.paid_at, p.amount_uzs, b.refund_id, b.refunded_at, b.refunded_uzs
FROM paid p LEFT JOIN back b
  ON b.payment_id = p.payment_id AND b.refunded_at BETWEEN p.paid_at AND p.paid_at + INTERVAL 60 DAY
WHERE p.paid_at IS NOT NULL
