-- One row per order: buyer, city, status, time, total, contents and money received.
WITH d AS (SELECT DISTINCT * FROM raw_orders),
so AS (
  SELECT order_id, customer_id, status, payment_method, tz_label, total_uzs,
    CASE WHEN regexp_full_match(ordered_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         THEN TRY_CAST(replace(ordered_at, 'T', ' ') AS TIMESTAMP) END AS ordered_at,
    CASE WHEN regexp_full_match(shipped_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         THEN TRY_CAST(replace(shipped_at, 'T', ' ') AS TIMESTAMP) END AS shipped_at,
    CASE WHEN regexp_full_match(delivered_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         THEN TRY_CAST(replace(delivered_at, 'T', ' ') AS TIMESTAMP) END AS delivered_at
  FROM d
),
silver_orders AS (
  SELECT *, CASE WHEN tz_label = 'Asia/Tashkent' THEN ordered_at - INTERVAL 5 HOUR ELSE ordered_at END AS ordered_at_utc
  FROM so
),
cust AS (
  SELECT DISTINCT * FROM raw_customers
), lookup(city_variant, city_canonical) AS (
  VALUES ('Tashkent', 'Tashkent'), ('Tошкент', 'Tashkent'), ('Toshkent', 'Tashkent'),
         ('Samarkand', 'Samarkand'), ('Самарканд', 'Samarkand'), ('Samarqand', 'Samarkand'),
         ('Namangan', 'Namangan'), ('Наманган', 'Namangan'),
         ('Fergana', 'Fergana'), ('Фергана', 'Fergana'), ('Farg''ona', 'Fergana'),
         ('Bukhara', 'Bukhara'), ('Бухара', 'Bukhara'), ('Buxoro', 'Bukhara'),
         ('Andijan', 'Andijan'), ('Андижан', 'Andijan'), ('Andijon', 'Andijan')
), cities AS (
  SELECT c.customer_id, min(l.city_canonical) AS city FROM cust c LEFT JOIN lookup l ON c.city = l.city_variant GROUP BY 1
),
facts AS (
  SELECT order_id,
    CASE WHEN count(DISTINCT coalesce(status, '?')) = 1 THEN any_value(status) END AS status,
    CASE WHEN count(DISTINCT coalesce(payment_method, '?')) = 1 THEN any_value(payment_method) END AS payment_method,
    min(customer_id) AS customer_id, min(ordered_at_utc) AS ordered_at_utc, max(total_uzs) AS total_uzs
  FROM silver_orders GROUP BY 1
),
contents AS (
  SELECT order_id, count(*) AS lines, count(DISTINCT product_id) AS products, sum(quantity) AS units
  FROM (SELECT DISTINCT * FROM raw_order_items) GROUP BY 1
),
latest AS (
  SELECT * FROM payment_files
  WHERE file_name LIKE 'payme\_%.json' ESCAPE '\' OR file_name LIKE 'click\_%.json' ESCAPE '\'
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, file_id DESC) = 1
),
objects AS (
  SELECT file_name, landed_at, CASE WHEN file_name LIKE 'payme%' THEN 'payme' ELSE 'click' END AS feed,
    unnest(from_json(body, '[{"payment_id":"VARCHAR","order_id":"BIGINT","amount":"DECIMAL(18,2)","currency":"VARCHAR","status":"VARCHAR","source":"VARCHAR","paid_at":"VARCHAR"}]'), recursive := true)
  FROM latest WHERE coalesce(json_type(TRY_CAST(body AS JSON)) = 'ARRAY', false)
),
silver_payments AS (
  SELECT payment_id, order_id, amount,
    CAST(CASE WHEN source = 'payme' THEN amount * 0.01 ELSE amount END AS DECIMAL(18,2)) AS amount_uzs,
    currency, status, source,
    CASE WHEN regexp_full_match(paid_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         THEN TRY_CAST(replace(paid_at, 'T', ' ') AS TIMESTAMP) END AS paid_at,
    file_name, landed_at, feed
  FROM objects
),
paid AS (
  SELECT order_id, sum(amount) AS paid_uzs FROM (
    SELECT order_id, payment_id, max(amount_uzs) AS amount FROM silver_payments WHERE status = 'paid' GROUP BY 1, 2
  ) GROUP BY 1
)
SELECT f.order_id, f.status, f.payment_method, f.customer_id, ci.city, f.ordered_at_utc, f.total_uzs,
  coalesce(c.lines, 0) AS lines, coalesce(c.products, 0) AS products, CAST(coalesce(c.units, 0) AS BIGINT) AS units,
  CAST(CASE WHEN p.order_id IS NULL THEN 0 ELSE p.paid_uzs END AS DECIMAL(38,2)) AS paid_uzs
FROM facts f
LEFT JOIN contents c ON f.order_id = c.order_id
LEFT JOIN paid p ON f.order_id = p.order_id
LEFT JOIN cities ci ON f.customer_id = ci.customer_id
