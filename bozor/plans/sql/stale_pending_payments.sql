-- Payments still pending (latest delivered status) 7 or more days after first landing, as of the latest provider landing.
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
as_of AS (
  SELECT max(landed_at) AS t FROM payment_files
  WHERE file_name LIKE 'payme\_%.json' ESCAPE '\' OR file_name LIKE 'click\_%.json' ESCAPE '\'
),
scaled AS (
  SELECT *, CAST(CASE WHEN source = 'payme' THEN amount * 0.01 ELSE amount END AS DECIMAL(18,2)) AS amount_uzs FROM objects
),
h AS (
  SELECT payment_id, min(landed_at) AS first_landed_at,
    list(struct_pack(status := status, source := source, order_id := order_id, amount_uzs := amount_uzs)
         ORDER BY landed_at, file_name, status, source, order_id, amount_uzs)[-1] AS latest
  FROM scaled WHERE payment_id IS NOT NULL GROUP BY payment_id
),
aged AS (
  SELECT h.*, (epoch_us(as_of.t) - epoch_us(h.first_landed_at)) / 86400000000.0 AS pending_days FROM h, as_of
)
SELECT payment_id, latest.source AS source, latest.order_id AS order_id, latest.amount_uzs AS amount_uzs,
  first_landed_at, pending_days
FROM aged WHERE latest.status = 'pending' AND pending_days >= 7
