-- Daily ad spend next to orders and gross value per Tashkent calendar day, with ROAS.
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
facts AS (
  SELECT order_id, max(total_uzs) AS total_uzs, min(ordered_at_utc) AS t FROM silver_orders GROUP BY 1
),
silver_ad_stats AS (
  SELECT
    CASE WHEN regexp_full_match(report_day, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(report_day AS DATE) END AS report_day,
    campaign, ad_group, device,
    CASE WHEN regexp_full_match(trim(impressions), '[+-]?\d+') THEN TRY_CAST(trim(impressions) AS BIGINT) END AS impressions,
    CASE WHEN regexp_full_match(trim(clicks), '[+-]?\d+') THEN TRY_CAST(trim(clicks) AS BIGINT) END AS clicks,
    CASE WHEN replace(trim(cost), ',', '') <> '' THEN TRY_CAST(replace(trim(cost), ',', '') AS DECIMAL(18,2)) END AS cost_uzs,
    CASE WHEN trim(conversions) <> '' THEN TRY_CAST(trim(conversions) AS DOUBLE) END AS conversions,
    currency
  FROM ad_stats WHERE NOT coalesce(starts_with(report_day, 'Total:'), false)
),
spend AS (
  SELECT report_day AS day, CAST(sum(cost_uzs) AS DECIMAL(38,2)) AS cost_uzs FROM silver_ad_stats
  WHERE report_day IS NOT NULL GROUP BY 1
), ord AS (
  SELECT CAST(t + INTERVAL 5 HOUR AS DATE) AS day, count(*) AS orders, CAST(sum(total_uzs) AS DECIMAL(38,2)) AS gross_uzs
  FROM facts WHERE t IS NOT NULL GROUP BY 1
)
SELECT coalesce(s.day, o.day) AS day, s.cost_uzs, CAST(coalesce(o.orders, 0) AS BIGINT) AS orders,
  CAST(coalesce(o.gross_uzs, 0) AS DECIMAL(38,2)) AS gross_uzs,
  CASE WHEN s.cost_uzs <> 0 THEN CAST(coalesce(o.gross_uzs, 0) AS DOUBLE) / CAST(s.cost_uzs AS DOUBLE) END AS roas
FROM spend s FULL OUTER JOIN ord o ON s.day = o.day
