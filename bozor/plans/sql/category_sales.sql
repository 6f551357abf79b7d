-- Lines, units and revenue per category label; a product with two labels counts under both.
WITH i AS (SELECT DISTINCT * FROM raw_order_items),
labels AS (SELECT DISTINCT product_id, category FROM raw_products)
SELECT l.category, CAST(count(*) AS BIGINT) AS lines, CAST(sum(i.quantity) AS BIGINT) AS units,
  CAST(sum(i.line_total_uzs) AS DECIMAL(38,2)) AS revenue_uzs
FROM i LEFT JOIN labels l ON i.product_id = l.product_id GROUP BY 1
