-- The ad report read back from its CSV landing: every line and value unchanged.
SELECT report_day, campaign, ad_group, device, impressions, clicks, cost, conversions, currency FROM ad_stats
