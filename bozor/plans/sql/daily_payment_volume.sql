-- Distinct paid payments and their UZS sum per paid date and source.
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
once AS (
  SELECT CAST(paid_at AS DATE) AS paid_date, source, payment_id, max(amount_uzs) AS amount_uzs FROM silver_payments
  WHERE status = 'paid' AND paid_at IS NOT NULL GROUP BY 1, 2, 3
)
SELECT paid_date, source, CAST(count(payment_id) AS BIGINT) AS payments, CAST(sum(amount_uzs) AS DECIMAL(38,2)) AS amount_uzs
FROM once GROUP BY 1, 2
