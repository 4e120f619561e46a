-- Monthly clicks, impressions, cost and cost per click per customer and campaign.
SELECT customer_id, campaign.id AS campaign_id, CAST(date_trunc('month', segments.date) AS DATE) AS month,
       sum(metrics.clicks) AS clicks, sum(metrics.impressions) AS impressions,
       coalesce(sum(metrics.cost_micros), 0) AS cost_micros, count(*) FILTER (WHERE metrics.cost_micros IS NULL) AS rows_without_cost,
       CASE WHEN sum(metrics.clicks) <> 0 THEN coalesce(sum(metrics.cost_micros), 0) / sum(metrics.clicks) END AS cpc_micros
FROM ad_rows WHERE resource = 'ad_group_daily' GROUP BY ALL
