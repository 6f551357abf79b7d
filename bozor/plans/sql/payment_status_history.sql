-- Per payment_id: deliveries, each status once in order of its first landing (ties by file name, then status),
-- and the latest delivered status (ties by file name, then status, then source).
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
first_seen AS (
  SELECT payment_id, status, landed_at, file_name FROM objects WHERE payment_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY payment_id, status ORDER BY landed_at, file_name) = 1
),
seen AS (
  SELECT payment_id, list(status ORDER BY landed_at, file_name, status NULLS FIRST) AS status_history
  FROM first_seen GROUP BY payment_id
),
h AS (
  SELECT payment_id,
    list(source ORDER BY landed_at, file_name, status, source)[-1] AS source,
    CAST(count(*) AS BIGINT) AS deliveries, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
    list(status ORDER BY landed_at, file_name, status, source)[-1] AS latest_status
  FROM objects WHERE payment_id IS NOT NULL GROUP BY payment_id
)
SELECT h.payment_id, source, deliveries, first_landed_at, last_landed_at, status_history, latest_status,
  coalesce(latest_status IN ('paid', 'failed', 'cancelled'), false) AS settled
FROM h JOIN seen USING (payment_id)
