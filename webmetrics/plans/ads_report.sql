-- All customers' daily ad-group rows with clicks over two years, flattened to named columns.
SELECT customer_id, campaign.id AS "campaign/id", campaign.name AS "campaign/name", ad_group.id AS "ad_group/id",
       segments.date AS "segments/date", metrics.clicks AS clicks, metrics.impressions AS impressions,
       metrics.cost_micros AS cost_micros
FROM ad_rows
WHERE resource = 'ad_group_daily'
  AND segments.date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' AND metrics.clicks > 0
