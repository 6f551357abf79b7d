-- Every order row with its UTC order time (Tashkent is five hours ahead of UTC in the data's span).
WITH parsed AS (
  SELECT order_id, ordered_at, tz_label,
    CASE WHEN regexp_full_match(ordered_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         THEN TRY_CAST(replace(ordered_at, 'T', ' ') AS TIMESTAMP) END AS ts
  FROM raw_orders
)
SELECT order_id, ordered_at, tz_label,
  CASE WHEN tz_label = 'Asia/Tashkent' THEN ts - INTERVAL 5 HOUR ELSE ts END AS ordered_at_utc
FROM parsed
