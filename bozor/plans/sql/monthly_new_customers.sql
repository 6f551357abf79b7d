-- Customers per month of earliest registration, and guests among them.
WITH d AS (SELECT DISTINCT * FROM raw_customers),
c AS (
  SELECT customer_id,
    min(CASE WHEN regexp_full_match(registered_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
             THEN TRY_CAST(replace(registered_at, 'T', ' ') AS TIMESTAMP) END) AS reg,
    bool_or(coalesce(is_guest, false)) AS guest
  FROM d GROUP BY 1
)
SELECT CAST(date_trunc('month', reg) AS DATE) AS month, CAST(count(*) AS BIGINT) AS new_customers,
  CAST(count(*) FILTER (WHERE guest) AS BIGINT) AS guests
FROM c WHERE reg IS NOT NULL GROUP BY 1
