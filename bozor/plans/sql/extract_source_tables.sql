-- Rows written per extracted table: every source row, duplicates included.
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM raw_customers
UNION ALL SELECT 'products', count(*) FROM raw_products
UNION ALL SELECT 'orders', count(*) FROM raw_orders
UNION ALL SELECT 'order_items', count(*) FROM raw_order_items
