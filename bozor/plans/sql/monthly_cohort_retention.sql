-- Share of each first-order month cohort active in each later month.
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
am AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', ordered_at_utc) AS DATE) AS month FROM silver_orders
  WHERE customer_id IS NOT NULL AND ordered_at_utc IS NOT NULL
), co AS (SELECT customer_id, min(month) AS cohort FROM am GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM co GROUP BY 1),
cells AS (
  SELECT co.cohort, CAST(date_diff('month', co.cohort, am.month) AS INTEGER) AS month_offset, count(*) AS active
  FROM am JOIN co USING (customer_id) GROUP BY 1, 2
)
SELECT c.cohort, c.month_offset, CAST(s.cohort_size AS BIGINT) AS cohort_size, CAST(c.active AS BIGINT) AS active,
  CAST(c.active AS DOUBLE) / s.cohort_size AS retention
FROM cells c JOIN sizes s USING (cohort)
