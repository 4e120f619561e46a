-- Traffic, search performance and index state per site and month.
WITH h AS (
  SELECT DISTINCT t.hit_id, site_id, CAST(date_trunc('month', try_strptime(dateHourMinute, '%Y%m%d%H%M')) AS DATE) AS month, is_google_organic AS g,
         coalesce(sessions, 0) AS sessions, coalesce(transactions, 0) AS transactions, coalesce(itemRevenue, 0) AS revenue, clientId
  FROM traffic_hits t JOIN {traffic_flags} f ON f.hit_id = t.hit_id
  WHERE regexp_full_match(dateHourMinute, '[0-9]{12}') AND try_strptime(dateHourMinute, '%Y%m%d%H%M') IS NOT NULL
), a AS (
  SELECT site_id, month, sum(sessions) AS sessions, sum(CASE WHEN g THEN sessions ELSE 0 END) AS organic_sessions, sum(transactions) AS transactions,
         sum(revenue) AS item_revenue, count(DISTINCT clientId) AS visitors FROM h GROUP BY ALL
), s AS (
  SELECT site_id, CAST(date_trunc('month', record_date) AS DATE) AS month, sum(clicks) AS clicks, sum(impressions) AS impressions,
         sum(position * impressions) AS w FROM {upsert_search_daily} WHERE record_date IS NOT NULL GROUP BY ALL
), m AS (SELECT site_id, month FROM a UNION SELECT site_id, month FROM s), i AS (
  SELECT DISTINCT site_id, url, request_id, fetched_at, payload->>'$.inspectionResult.indexStatusResult.verdict' AS verdict
  FROM inspection_pages WHERE error IS NULL AND json_valid(payload) AND json_type(payload, '$.inspectionResult.indexStatusResult') = 'OBJECT'
), st AS (
  SELECT m.site_id, m.month, url, arg_max(verdict = 'PASS' AND verdict IS NOT NULL, (fetched_at, request_id)) AS indexed
  FROM m JOIN i ON i.site_id = m.site_id AND fetched_at < m.month + INTERVAL 1 MONTH GROUP BY ALL
), ix AS (SELECT site_id, month, count(*) AS inspected_urls, count(*) FILTER (indexed) AS indexed_urls FROM st GROUP BY ALL)
SELECT m.site_id, m.month, coalesce(sessions, 0) AS sessions, coalesce(organic_sessions, 0) AS organic_sessions, coalesce(transactions, 0) AS transactions,
       coalesce(item_revenue, 0) AS item_revenue, coalesce(visitors, 0) AS visitors, coalesce(clicks, 0) AS clicks, coalesce(impressions, 0) AS impressions,
       CASE WHEN impressions <> 0 THEN w / impressions END AS position, coalesce(inspected_urls, 0) AS inspected_urls, coalesce(indexed_urls, 0) AS indexed_urls
FROM m LEFT JOIN a ON a.site_id = m.site_id AND a.month = m.month LEFT JOIN s ON s.site_id = m.site_id AND s.month = m.month
LEFT JOIN ix ON ix.site_id = m.site_id AND ix.month = m.month
