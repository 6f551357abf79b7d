-- Generic data tests on the staging models: one failure count per check.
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
  SELECT payment_id, order_id, status, source FROM objects
),
c AS (SELECT DISTINCT * FROM raw_customers),
o AS (SELECT DISTINCT * FROM raw_orders),
p AS (SELECT DISTINCT * FROM raw_products),
checks AS (
  SELECT 'stg_customers' AS model, 'customer_id' AS column_name, 'unique' AS test,
    (SELECT count(*) FROM (SELECT customer_id FROM c WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'stg_customers', 'customer_id', 'not_null', (SELECT count(*) FROM c WHERE customer_id IS NULL)
  UNION ALL SELECT 'stg_products', 'product_id', 'unique',
    (SELECT count(*) FROM (SELECT product_id FROM p WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_products', 'product_id', 'not_null', (SELECT count(*) FROM p WHERE product_id IS NULL)
  UNION ALL SELECT 'stg_orders', 'order_id', 'unique',
    (SELECT count(*) FROM (SELECT order_id FROM o WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_orders', 'order_id', 'not_null', (SELECT count(*) FROM o WHERE order_id IS NULL)
  UNION ALL SELECT 'stg_payments', 'payment_id', 'unique',
    (SELECT count(*) FROM (SELECT payment_id FROM silver_payments WHERE payment_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_payments', 'payment_id', 'not_null', (SELECT count(*) FROM silver_payments WHERE payment_id IS NULL)
  UNION ALL SELECT 'stg_orders', 'customer_id', 'relationships',
    (SELECT count(*) FROM o WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM c WHERE customer_id IS NOT NULL))
  UNION ALL SELECT 'stg_payments', 'order_id', 'relationships',
    (SELECT count(*) FROM silver_payments WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM o WHERE order_id IS NOT NULL))
  UNION ALL SELECT 'stg_orders', 'status', 'accepted_values',
    (SELECT count(DISTINCT status) FROM o WHERE status IS NOT NULL
       AND status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled', 'refunded'))
  UNION ALL SELECT 'stg_payments', 'status', 'accepted_values',
    (SELECT count(DISTINCT status) FROM silver_payments WHERE status IS NOT NULL
       AND status NOT IN ('paid', 'pending', 'cancelled', 'failed'))
  UNION ALL SELECT 'stg_payments', 'source', 'accepted_values',
    (SELECT count(DISTINCT source) FROM silver_payments WHERE source IS NOT NULL AND source NOT IN ('payme', 'click'))
)
SELECT model, column_name, test, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks
