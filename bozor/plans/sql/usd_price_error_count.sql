-- Flagged distinct product rows, all distinct rows and the flagged share.
WITH floors(category, floor_uzs) AS (
  VALUES ('Elektronika', 5000), ('Электроника', 5000), ('Moda', 3000), ('Мода', 3000), ('Fashion', 3000),
         ('Uy jihozlari', 2000), ('Товары для дома', 2000), ('Oziq-ovqat', 1000), ('Продукты', 1000),
         ('Boshqa', 1500), ('Другое', 1500)
), d AS (SELECT DISTINCT * FROM raw_products), c AS (
  SELECT CAST(count(*) FILTER (WHERE d.price_listed < f.floor_uzs) AS BIGINT) AS flagged_rows,
         CAST(count(*) AS BIGINT) AS total_rows
  FROM d LEFT JOIN floors f ON d.category = f.category
)
SELECT flagged_rows, total_rows,
  CASE WHEN total_rows > 0 THEN CAST(flagged_rows AS DOUBLE) / total_rows END AS flagged_share
FROM c
