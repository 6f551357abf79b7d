-- Lines landed per manifest route: one line per source row.
SELECT 'public-customers.jsonl' AS source_name, 'woocommerce/customers/' AS destination, CAST(count(*) AS BIGINT) AS lines FROM raw_customers
UNION ALL SELECT 'public-products.jsonl', 'woocommerce/products/', count(*) FROM raw_products
UNION ALL SELECT 'public-orders.jsonl', 'woocommerce/orders/', count(*) FROM raw_orders
UNION ALL SELECT 'public-order_items.jsonl', 'woocommerce/order_items/', count(*) FROM raw_order_items
