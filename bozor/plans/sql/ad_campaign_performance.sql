-- Totals, click-through rate and cost per click per campaign.
WITH silver_ad_stats AS (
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
c AS (
  SELECT campaign, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
    CAST(sum(cost_uzs) AS DECIMAL(38,2)) AS cost_uzs
  FROM silver_ad_stats GROUP BY 1
)
SELECT campaign, impressions, clicks, cost_uzs,
  CASE WHEN impressions <> 0 THEN CAST(clicks AS DOUBLE) / impressions END AS ctr,
  CASE WHEN clicks <> 0 THEN CAST(cost_uzs AS DOUBLE) / clicks END AS cost_per_click
FROM c
