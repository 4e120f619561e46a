-- Hourly traffic per site over distinct hits.
WITH h AS (
  SELECT DISTINCT * FROM traffic_hits WHERE regexp_full_match(dateHourMinute, '[0-9]{12}')
     AND try_strptime(substr(dateHourMinute, 1, 10), '%Y%m%d%H') IS NOT NULL
)
SELECT site_id, try_strptime(substr(dateHourMinute, 1, 10), '%Y%m%d%H') AS hour_start, count(*) AS hits,
       count(DISTINCT clientId) AS visitors, sum(coalesce(sessions, 0)) AS sessions,
       sum(coalesce(transactions, 0)) AS transactions, sum(coalesce(itemRevenue, 0)) AS item_revenue
FROM h GROUP BY ALL
