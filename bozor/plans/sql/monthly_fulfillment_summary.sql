-- Per month of order: orders, shipped, delivered and average hours to ship and deliver.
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
clock AS (
  SELECT order_id, min(ordered_at) AS o, min(shipped_at) AS s, min(delivered_at) AS dl FROM silver_orders GROUP BY 1
)
SELECT CAST(date_trunc('month', o) AS DATE) AS month, CAST(count(*) AS BIGINT) AS orders,
  CAST(count(s) AS BIGINT) AS shipped, CAST(count(dl) AS BIGINT) AS delivered,
  avg(epoch_us(s - o) / 3600000000.0) AS avg_hours_to_ship, avg(epoch_us(dl - o) / 3600000000.0) AS avg_hours_to_deliver
FROM clock WHERE o IS NOT NULL GROUP BY 1
