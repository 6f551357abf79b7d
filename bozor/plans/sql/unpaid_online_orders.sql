-- Online-paid orders per method, and those with no payment record at all.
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
)
,
o AS (SELECT DISTINCT order_id, payment_method FROM raw_orders WHERE payment_method IN ('payme', 'click'))
SELECT m.payment_method, CAST(count(o.order_id) AS BIGINT) AS orders,
  CAST(count(o.order_id) FILTER (WHERE o.order_id NOT IN (SELECT order_id FROM silver_payments WHERE order_id IS NOT NULL)) AS BIGINT) AS without_payment
FROM (VALUES ('payme'), ('click')) m(payment_method) LEFT JOIN o ON o.payment_method = m.payment_method GROUP BY 1
