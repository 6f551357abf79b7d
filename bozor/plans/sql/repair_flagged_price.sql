-- Every product row with the USD flag and the price repaired at 12,500 UZS per USD when flagged.
WITH floors(category, floor_uzs) AS (
  VALUES ('Elektronika', 5000), ('Электроника', 5000), ('Moda', 3000), ('Мода', 3000), ('Fashion', 3000),
         ('Uy jihozlari', 2000), ('Товары для дома', 2000), ('Oziq-ovqat', 1000), ('Продукты', 1000),
         ('Boshqa', 1500), ('Другое', 1500)
), flagged AS (
  SELECT p.product_id, p.price_listed, coalesce(p.price_listed < f.floor_uzs, false) AS is_usd_error_detected
  FROM raw_products p LEFT JOIN floors f ON p.category = f.category
)
SELECT product_id, price_listed, is_usd_error_detected,
  CAST(CASE WHEN is_usd_error_detected THEN price_listed * 12500 ELSE price_listed END AS DECIMAL(18,2)) AS price_uzs_clean
FROM flagged
