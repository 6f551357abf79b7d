-- Orders and gross value per canonical customer city and UTC month.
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
facts AS (
  SELECT order_id, max(total_uzs) AS total_uzs, min(ordered_at_utc) AS ordered_at_utc,
         min(customer_id) AS customer_id, bool_or(coalesce(status = 'cancelled', false)) AS cancelled
  FROM silver_orders GROUP BY order_id
),
cust AS (
  SELECT DISTINCT * FROM raw_customers
), lookup(city_variant, city_canonical) AS (
  VALUES ('Tashkent', 'Tashkent'), ('Tошкент', 'Tashkent'), ('Toshkent', 'Tashkent'),
         ('Samarkand', 'Samarkand'), ('Самарканд', 'Samarkand'), ('Samarqand', 'Samarkand'),
         ('Namangan', 'Namangan'), ('Наманган', 'Namangan'),
         ('Fergana', 'Fergana'), ('Фергана', 'Fergana'), ('Farg''ona', 'Fergana'),
         ('Bukhara', 'Bukhara'), ('Бухара', 'Bukhara'), ('Buxoro', 'Bukhara'),
         ('Andijan', 'Andijan'), ('Андижан', 'Andijan'), ('Andijon', 'Andijan')
), cities AS (
  SELECT c.customer_id, min(l.city_canonical) AS city FROM cust c LEFT JOIN lookup l ON c.city = l.city_variant GROUP BY 1
)
SELECT ci.city, CAST(date_trunc('month', f.ordered_at_utc) AS DATE) AS month, CAST(count(*) AS BIGINT) AS orders,
  CAST(sum(f.total_uzs) AS DECIMAL(38,2)) AS gross_uzs
FROM facts f LEFT JOIN cities ci ON f.customer_id = ci.customer_id
WHERE f.ordered_at_utc IS NOT NULL GROUP BY 1, 2
