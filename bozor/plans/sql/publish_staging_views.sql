-- Rows returned by each staging view: the rows of its silver table.
WITH latest AS (
  SELECT * FROM payment_files
  WHERE file_name LIKE 'payme\_%.json' ESCAPE '\' OR file_name LIKE 'click\_%.json' ESCAPE '\'
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, file_id DESC) = 1
),
objects AS (
  SELECT file_name, landed_at, CASE WHEN file_name LIKE 'payme%' THEN 'payme' ELSE 'click' END AS feed,
    unnest(from_json(body, '[{"payment_id":"VARCHAR","order_id":"BIGINT","amount":"DECIMAL(18,2)","currency":"VARCHAR","status":"VARCHAR","source":"VARCHAR","paid_at":"VARCHAR"}]'), recursive := true)
  FROM latest WHERE coalesce(json_type(TRY_CAST(body AS JSON)) = 'ARRAY', false)
)
SELECT 'stg_customers' AS view_name, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM raw_customers)) AS BIGINT) AS rows
UNION ALL SELECT 'stg_orders', (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_orders))
UNION ALL SELECT 'stg_payments', (SELECT count(*) FROM objects)
UNION ALL SELECT 'stg_products', (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_products))
