-- Distinct customer rows whose city is none of the 17 lookup spellings.
SELECT DISTINCT * FROM raw_customers
WHERE city IS NULL OR city NOT IN (
  'Tashkent', 'Tошкент', 'Toshkent', 'Samarkand', 'Самарканд', 'Samarqand', 'Namangan', 'Наманган',
  'Fergana', 'Фергана', 'Farg''ona', 'Bukhara', 'Бухара', 'Buxoro', 'Andijan', 'Андижан', 'Andijon')
