-- Mobile or tablet hits grouped by site and device, keeping groups with revenue.
WITH h AS (
  SELECT DISTINCT hit_id, site_id, deviceCategory AS device, sessions, itemRevenue FROM traffic_hits
  WHERE deviceCategory IN ('mobile', 'tablet')
)
SELECT site_id, device, sum(coalesce(sessions, 0)) AS sessions, sum(coalesce(itemRevenue, 0)) AS item_revenue
FROM h GROUP BY ALL HAVING sum(coalesce(itemRevenue, 0)) > 0
