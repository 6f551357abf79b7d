-- Orders with two or more distinct rows after exact deduplication, with their distinct statuses.
WITH d AS (SELECT DISTINCT * FROM raw_orders)
SELECT order_id, CAST(count(*) AS BIGINT) AS versions,
  list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))) AS statuses
FROM d GROUP BY order_id HAVING count(*) >= 2
