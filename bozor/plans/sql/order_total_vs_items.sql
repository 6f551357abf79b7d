-- Orders whose largest stored total differs from the sum of their distinct order lines.
WITH o AS (SELECT order_id, max(total_uzs) AS order_total_uzs FROM (SELECT DISTINCT * FROM raw_orders) GROUP BY 1),
i AS (SELECT order_id, CAST(sum(line_total_uzs) AS DECIMAL(38,2)) AS items_total_uzs
      FROM (SELECT DISTINCT * FROM raw_order_items) GROUP BY 1)
SELECT o.order_id, o.order_total_uzs, i.items_total_uzs,
  CAST(o.order_total_uzs - i.items_total_uzs AS DECIMAL(38,2)) AS difference
FROM o LEFT JOIN i USING (order_id)
WHERE i.items_total_uzs IS NULL OR i.items_total_uzs <> o.order_total_uzs
