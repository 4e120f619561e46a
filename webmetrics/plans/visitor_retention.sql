-- Visitors of each month's newcomers who are back in later months.
WITH h AS (
  SELECT DISTINCT hit_id, site_id, clientId, CAST(date_trunc('month', try_strptime(dateHourMinute, '%Y%m%d%H%M')) AS DATE) AS month,
         coalesce(transactions, 0) AS transactions, coalesce(itemRevenue, 0) AS revenue
  FROM traffic_hits
  WHERE clientId IS NOT NULL AND regexp_full_match(dateHourMinute, '[0-9]{12}') AND try_strptime(dateHourMinute, '%Y%m%d%H%M') IS NOT NULL
), c AS (SELECT *, min(month) OVER (PARTITION BY site_id, clientId) AS cohort_month FROM h), g AS (
  SELECT site_id, cohort_month, count(DISTINCT clientId) AS cohort_visitors,
         unnest(range(0, 1 + datediff('month', cohort_month, (SELECT max(month) FROM h WHERE h.site_id = c.site_id)))) AS months_since
  FROM c GROUP BY site_id, cohort_month
), s AS (
  SELECT site_id, cohort_month, datediff('month', cohort_month, month) AS months_since, count(DISTINCT clientId) AS visitors,
         sum(transactions) AS transactions, sum(revenue) AS item_revenue FROM c GROUP BY ALL
)
SELECT g.site_id, g.cohort_month, CAST(g.months_since AS INTEGER) AS months_since, cohort_visitors, coalesce(visitors, 0) AS visitors,
       coalesce(visitors, 0) / cohort_visitors AS retention, coalesce(transactions, 0) AS transactions, coalesce(item_revenue, 0) AS item_revenue
FROM g LEFT JOIN s ON s.site_id = g.site_id AND s.cohort_month = g.cohort_month AND s.months_since = g.months_since
