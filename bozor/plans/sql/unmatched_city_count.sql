-- Distinct customer rows missed by the city lookup, and all distinct rows.
WITH d AS (SELECT DISTINCT * FROM raw_customers)
SELECT
  CAST(count(*) FILTER (WHERE city IS NULL OR city NOT IN (
    'Tashkent', 'Tошкент', 'Toshkent', 'Samarkand', 'Самарканд', 'Samarqand', 'Namangan', 'Наманган',
    'Fergana', 'Фергана', 'Farg''ona', 'Bukhara', 'Бухара', 'Buxoro', 'Andijan', 'Андижан', 'Andijon')) AS BIGINT) AS unmatched_rows,
  CAST(count(*) AS BIGINT) AS total_rows
FROM d
