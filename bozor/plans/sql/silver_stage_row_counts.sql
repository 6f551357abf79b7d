-- Row counts at each stage of the four silver jobs.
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
SELECT 'customers' AS job, 'read' AS stage, CAST((SELECT count(*) FROM raw_customers) AS BIGINT) AS rows
UNION ALL SELECT 'customers', 'deduplicated', (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_customers))
UNION ALL SELECT 'customers', 'written', (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_customers))
UNION ALL SELECT 'orders', 'read', (SELECT count(*) FROM raw_orders)
UNION ALL SELECT 'orders', 'deduplicated', (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_orders))
UNION ALL SELECT 'orders', 'written', (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_orders))
UNION ALL SELECT 'products', 'read', (SELECT count(*) FROM raw_products)
UNION ALL SELECT 'products', 'deduplicated', (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_products))
UNION ALL SELECT 'products', 'written', (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_products))
UNION ALL SELECT 'payments', 'read', (SELECT count(*) FROM objects)
UNION ALL SELECT 'payments', 'merged', (SELECT count(*) FROM objects)
UNION ALL SELECT 'payments', 'scaled', (SELECT count(*) FROM objects)
UNION ALL SELECT 'payments', 'written', (SELECT count(*) FROM objects)
