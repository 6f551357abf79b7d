-- Rows, distinct rows, distinct non-null keys and inflation of each raw extract.
SELECT 'raw_customers' AS table_name, CAST(count(*) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM raw_customers)) AS BIGINT) AS distinct_rows,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_keys,
  CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_customers)) AS inflation
FROM raw_customers
UNION ALL
SELECT 'raw_products', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_products)),
  count(DISTINCT product_id), CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_products))
FROM raw_products
UNION ALL
SELECT 'raw_orders', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_orders)),
  count(DISTINCT order_id), CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_orders))
FROM raw_orders
UNION ALL
SELECT 'raw_order_items', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_items)),
  count(DISTINCT (order_id, line_no)) FILTER (WHERE order_id IS NOT NULL AND line_no IS NOT NULL),
  CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_items))
FROM raw_order_items
