-- Estimated (here: exact) distinct buying customers per UTC order date.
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
)
SELECT CAST(ordered_at_utc AS DATE) AS order_date_utc, CAST(count(DISTINCT customer_id) AS BIGINT) AS buyers
FROM silver_orders WHERE customer_id IS NOT NULL AND ordered_at_utc IS NOT NULL GROUP BY 1
