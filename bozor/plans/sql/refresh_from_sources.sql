-- Rows landed and rows stored per silver table.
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
SELECT 'customers' AS table_name, (SELECT count(*) FROM raw_customers) AS landed_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_customers)) AS silver_rows
UNION ALL SELECT 'orders', (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_orders))
UNION ALL SELECT 'products', (SELECT count(*) FROM raw_products), (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_products))
UNION ALL SELECT 'payments', (SELECT count(*) FROM objects), (SELECT count(*) FROM objects)
UNION ALL SELECT 'order_items', (SELECT count(*) FROM raw_order_items),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_items))
UNION ALL SELECT 'ad_stats', (SELECT count(*) FROM ad_stats),
  (SELECT count(*) FROM ad_stats WHERE NOT coalesce(starts_with(report_day, 'Total:'), false))
