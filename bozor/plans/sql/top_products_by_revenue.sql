-- The 20 products with the highest line revenue over distinct order lines.
WITH s AS (
  SELECT product_id, sum(line_total_uzs) AS revenue_uzs, sum(quantity) AS units, count(*) AS lines
  FROM (SELECT DISTINCT * FROM raw_order_items) GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY revenue_uzs DESC, product_id) AS INTEGER) AS rank, product_id,
  CAST(revenue_uzs AS DECIMAL(38,2)) AS revenue_uzs, CAST(units AS BIGINT) AS units, CAST(lines AS BIGINT) AS lines
FROM s ORDER BY revenue_uzs DESC, product_id LIMIT 20
