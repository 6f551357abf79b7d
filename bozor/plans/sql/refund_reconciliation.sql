-- Paid payments of refunded or cancelled orders that were not fully paid back.
WITH latest AS (
  SELECT * FROM payment_files
  WHERE file_name LIKE 'payme\_%.json' ESCAPE '\' OR file_name LIKE 'click\_%.json' ESCAPE '\'
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, file_id DESC) = 1
),
objects AS (
  SELECT file_name, landed_at, CASE WHEN file_name LIKE 'payme%' THEN 'payme' ELSE 'click' END AS feed,
    unnest(from_json(body, '[{"payment_id":"VARCHAR","order_id":"BIGINT","amount":"DECIMAL(18,2)","currency":"VARCHAR","status":"VARCHAR","source":"VARCHAR","paid_at":"VARCHAR"}]'), recursive := true)
  FROM latest WHERE coalesce(json_type(TRY_CAST(body AS JSON)) = 'ARRAY', false)
),
silver_payments AS (
  SELECT payment_id, order_id, amount,
    CAST(CASE WHEN source = 'payme' THEN amount * 0.01 ELSE amount END AS DECIMAL(18,2)) AS amount_uzs,
    currency, status, source,
    CASE WHEN regexp_full_match(paid_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         THEN TRY_CAST(replace(paid_at, 'T', ' ') AS TIMESTAMP) END AS paid_at,
    file_name, landed_at, feed
  FROM objects
),
affected AS (SELECT DISTINCT order_id FROM raw_orders WHERE status IN ('refunded', 'cancelled')),
paid AS (
  SELECT order_id, payment_id, max(amount_uzs) AS paid_uzs FROM silver_payments
  WHERE status = 'paid' AND payment_id IS NOT NULL AND order_id IN (FROM affected) GROUP BY 1, 2
),
once AS (
  SELECT payment_id, refund_id,
    max(CAST(CASE WHEN source = 'payme' THEN amount * 0.01 ELSE amount END AS DECIMAL(18,2))) AS returned
  FROM payment_refunds WHERE status = 'done' GROUP BY 1, 2
),
back AS (SELECT payment_id, sum(returned) AS refunded FROM once GROUP BY 1)
SELECT p.order_id, p.payment_id, p.paid_uzs, CAST(coalesce(b.refunded, 0) AS DECIMAL(38,2)) AS refunded_uzs,
  CAST(p.paid_uzs - coalesce(b.refunded, 0) AS DECIMAL(38,2)) AS unreversed_uzs
FROM paid p LEFT JOIN back b ON p.payment_id = b.payment_id
WHERE coalesce(b.refunded, 0) < p.paid_uzs
