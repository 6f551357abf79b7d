-- Stored silver products queried by path: the USD flag and repaired price of each distinct row.
WITH floors(category, floor_uzs) AS (
  VALUES ('Elektronika', 5000), ('Электроника', 5000), ('Moda', 3000), ('Мода', 3000), ('Fashion', 3000),
         ('Uy jihozlari', 2000), ('Товары для дома', 2000), ('Oziq-ovqat', 1000), ('Продукты', 1000),
         ('Boshqa', 1500), ('Другое', 1500)
), d AS (SELECT DISTINCT * FROM raw_products),
f AS (SELECT d.product_id, d.price_listed, coalesce(d.price_listed < fl.floor_uzs, false) AS is_usd_error_detected
      FROM d LEFT JOIN floors fl ON d.category = fl.category)
SELECT product_id, is_usd_error_detected,
  CAST(CASE WHEN is_usd_error_detected THEN price_listed * 12500 ELSE price_listed END AS DECIMAL(18,2)) AS price_uzs_clean
FROM f
