-- Days that the stock of each active product lasts at its sales of the last 28 order days.
WITH d AS (SELECT DISTINCT * FROM raw_orders),
so AS (
  SELECT order_id, customer_id, status, payment_method, tz_label, total_uzs,
    CASE WHEN regexp_full_match(ordered_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         THEN TRY_CAST(replace(ordered_at, 'T', ' ') AS TIMESTAMP) END AS ordered_at,
    CASE WHEN regexp_full_match(shipped_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         THEN TRY_CAST(replace(shipped_at, 'T', ' ') AS TIMESTAMP) END AS shipped_at,
    CASE WHEN regexp_full_match(delivered_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         THEN TRY_CAST(replace(delivered_at, 'T', ' ') AS TIMESTAMP) END AS delivered_at
  FROM d
),
silver_orders AS (
  SELECT *, CASE WHEN tz_label = 'Asia/Tashkent' THEN ordered_at - INTERVAL 5 HOUR ELSE ordered_at END AS ordered_at_utc
  FROM so
),
days AS (
  SELECT order_id, CAST(min(ordered_at_utc) AS DATE) AS day, bool_or(status = 'cancelled') AS cancelled
  FROM silver_orders GROUP BY 1 HAVING min(ordered_at_utc) IS NOT NULL
),
sold AS (
  SELECT product_id, sum(quantity) AS units FROM (SELECT DISTINCT * FROM raw_order_items)
  WHERE order_id IN (SELECT order_id FROM days WHERE NOT cancelled AND day >= (SELECT max(day) FROM days) - 27)
  GROUP BY 1
),
active AS (SELECT product_id, min(stock) AS stock FROM raw_products GROUP BY 1 HAVING bool_or(is_active))
SELECT a.product_id, a.stock, CAST(coalesce(s.units, 0) AS BIGINT) AS units_sold,
  CASE WHEN s.units > 0 AND a.stock < 0 THEN 0.0::DOUBLE
       WHEN s.units > 0 THEN a.stock * 28 / CAST(s.units AS DOUBLE) END AS days_cover
FROM active a LEFT JOIN sold s ON a.product_id = s.product_id
