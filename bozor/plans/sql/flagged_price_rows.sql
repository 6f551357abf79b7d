-- Distinct product rows below their category floor, with the repaired price.
WITH floors(category, floor_uzs) AS (
  VALUES ('Elektronika', 5000), ('Электроника', 5000), ('Moda', 3000), ('Мода', 3000), ('Fashion', 3000),
         ('Uy jihozlari', 2000), ('Товары для дома', 2000), ('Oziq-ovqat', 1000), ('Продукты', 1000),
         ('Boshqa', 1500), ('Другое', 1500)
), d AS (SELECT DISTINCT * FROM raw_products)
SELECT d.product_id, d.name, d.category, d.price_listed, d.stock, d.is_active,
  CAST(d.price_listed * 12500 AS DECIMAL(18,2)) AS price_uzs_clean
FROM d JOIN floors f ON d.category = f.category
WHERE d.price_listed < f.floor_uzs
