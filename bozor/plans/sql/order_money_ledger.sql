-- Charge, payments and refunds of each order paid online, with the running balance.
WITH orders AS (
  SELECT order_id,
    max(total_uzs) AS total_uzs, bool_or(coalesce(status IN ('cancelled', 'refunded'), false)) AS void,
    min(CASE WHEN regexp_full_match(ordered_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
        THEN TRY_CAST(replace(ordered_at, 'T', ' ') AS TIMESTAMP)
          - CASE WHEN tz_label = 'Asia/Tashkent' THEN INTERVAL 5 HOUR ELSE INTERVAL 0 HOUR END END) AS at_utc
  FROM raw_orders GROUP BY 1 HAVING bool_or(payment_method IN ('payme', 'click'))
),
latest AS (
  SELECT * FROM payment_files
  WHERE file_name LIKE 'payme\_%.json' ESCAPE '\' OR file_name LIKE 'click\_%.json' ESCAPE '\'
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, file_id DESC) = 1
),
objects AS (
  SELECT unnest(from_json(body, '[{"payment_id":"VARCHAR","order_id":"BIGINT","amount":"DECIMAL(18,2)","status":"VARCHAR","source":"VARCHAR","paid_at":"VARCHAR"}]'), recursive := true)
  FROM latest WHERE coalesce(json_type(TRY_CAST(body AS JSON)) = 'ARRAY', false)
),
paid AS (
  SELECT order_id, payment_id,
    max(CAST(CASE WHEN source = 'payme' THEN amount * 0.01 ELSE amount END AS DECIMAL(18,2))) AS amount,
    min(CASE WHEN regexp_full_match(paid_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
        THEN TRY_CAST(replace(paid_at, 'T', ' ') AS TIMESTAMP) END) - INTERVAL 5 HOUR AS at_utc
  FROM objects WHERE status = 'paid' AND payment_id IS NOT NULL AND order_id IN (SELECT order_id FROM orders) GROUP BY 1, 2
),
back AS (
  SELECT payment_id, refund_id,
    max(CAST(CASE WHEN source = 'payme' THEN amount * 0.01 ELSE amount END AS DECIMAL(18,2))) AS amount,
    min(CASE WHEN regexp_full_match(refunded_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
        THEN TRY_CAST(replace(refunded_at, 'T', ' ') AS TIMESTAMP) END) - INTERVAL 5 HOUR AS at_utc
  FROM payment_refunds WHERE status = 'done' GROUP BY 1, 2
),
entries AS (
  SELECT order_id, 'charge' AS kind, NULL AS payment_id, NULL AS refund_id, at_utc, CASE WHEN void THEN 0 ELSE total_uzs END AS amount FROM orders
  UNION ALL SELECT order_id, 'payment', payment_id, NULL, at_utc, -coalesce(amount, 0) FROM paid
  UNION ALL SELECT p.order_id, 'refund', p.payment_id, b.refund_id, b.at_utc, coalesce(b.amount, 0) FROM paid p JOIN back b USING (payment_id)
)
SELECT order_id, CAST(row_number() OVER w AS INTEGER) AS entry_no, kind, payment_id, CAST(refund_id AS BIGINT) AS refund_id, at_utc,
  CAST(amount AS DECIMAL(38,2)) AS amount_uzs, CAST(sum(amount) OVER w AS DECIMAL(38,2)) AS balance_uzs
FROM entries
WINDOW w AS (PARTITION BY order_id ORDER BY kind <> 'charge', at_utc NULLS FIRST, payment_id NULLS FIRST, refund_id NULLS FIRST ROWS UNBOUNDED PRECEDING)
