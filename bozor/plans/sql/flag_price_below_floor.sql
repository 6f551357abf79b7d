-- Every product row flagged when its price is strictly below its exact category label's floor.
WITH floors(category, floor_uzs) AS (
  VALUES ('Elektronika', 5000), ('Электроника', 5000), ('Moda', 3000), ('Мода', 3000), ('Fashion', 3000),
         ('Uy jihozlari', 2000), ('Товары для дома', 2000), ('Oziq-ovqat', 1000), ('Продукты', 1000),
         ('Boshqa', 1500), ('Другое', 1500)
)
SELECT p.product_id, p.category, p.price_listed, coalesce(p.price_listed < f.floor_uzs, false) AS is_usd_error_detected
FROM raw_products p LEFT JOIN floors f ON p.category = f.category
