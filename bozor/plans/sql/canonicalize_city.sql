-- Every customer row with its exactly matched spelling and canonical city.
WITH lookup(city_variant, city_canonical) AS (
  VALUES ('Tashkent', 'Tashkent'), ('Tошкент', 'Tashkent'), ('Toshkent', 'Tashkent'),
         ('Samarkand', 'Samarkand'), ('Самарканд', 'Samarkand'), ('Samarqand', 'Samarkand'),
         ('Namangan', 'Namangan'), ('Наманган', 'Namangan'),
         ('Fergana', 'Fergana'), ('Фергана', 'Fergana'), ('Farg''ona', 'Fergana'),
         ('Bukhara', 'Bukhara'), ('Бухара', 'Bukhara'), ('Buxoro', 'Bukhara'),
         ('Andijan', 'Andijan'), ('Андижан', 'Andijan'), ('Andijon', 'Andijan')
)
SELECT c.customer_id, c.email, c.city, c.registered_at, c.is_guest, l.city_variant, l.city_canonical
FROM raw_customers c LEFT JOIN lookup l ON c.city = l.city_variant
