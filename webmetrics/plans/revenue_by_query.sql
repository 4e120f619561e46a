-- Google organic revenue and sessions of each page, shared among the queries that brought its clicks.
WITH s AS (
  SELECT site_id, country_iso_code, CASE WHEN regexp_matches(split_part(page, '?', 1), '^(?:https?://)?[^/]*(/.*)') THEN regexp_extract(split_part(page, '?', 1), '^(?:https?://)?[^/]*(/.*)', 1) ELSE split_part(page, '?', 1) END AS landing_page, lower(query) AS query, sum(clicks) AS clicks
  FROM {upsert_search_daily} WHERE query IS NOT NULL GROUP BY ALL HAVING sum(clicks) > 0
), h AS (
  SELECT DISTINCT t.hit_id, site_id, countryId, landingPagePlusQueryString AS page, itemRevenue, sessions
  FROM traffic_hits t JOIN {traffic_flags} fl ON fl.hit_id = t.hit_id WHERE fl.is_google_organic
), cc AS (SELECT alpha_2, min(alpha_3) AS alpha_3 FROM country_codes GROUP BY alpha_2), a AS (
  SELECT site_id, coalesce(alpha_3, 'ZZZ') AS country_iso_code, CASE WHEN regexp_matches(split_part(page, '?', 1), '^(?:https?://)?[^/]*(/.*)') THEN regexp_extract(split_part(page, '?', 1), '^(?:https?://)?[^/]*(/.*)', 1) ELSE split_part(page, '?', 1) END AS landing_page,
         sum(coalesce(itemRevenue, 0)) AS item_revenue, sum(coalesce(sessions, 0)) AS sessions
  FROM h LEFT JOIN cc ON countryId = alpha_2 GROUP BY ALL
), k AS (SELECT site_id, country_iso_code, landing_page, sum(clicks) AS all_clicks FROM s GROUP BY ALL)
SELECT s.site_id, s.query, sum(s.clicks) AS clicks, coalesce(sum(item_revenue * s.clicks / all_clicks), 0) AS item_revenue,
       coalesce(sum(sessions * s.clicks / all_clicks), 0) AS sessions
FROM s JOIN k ON k.site_id = s.site_id AND k.country_iso_code IS NOT DISTINCT FROM s.country_iso_code AND k.landing_page IS NOT DISTINCT FROM s.landing_page
LEFT JOIN a ON a.site_id = s.site_id AND a.country_iso_code IS NOT DISTINCT FROM s.country_iso_code AND a.landing_page IS NOT DISTINCT FROM s.landing_page
GROUP BY s.site_id, s.query
UNION ALL
SELECT a.site_id, NULL, 0, sum(item_revenue), sum(sessions)
FROM a WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.site_id = a.site_id AND k.country_iso_code IS NOT DISTINCT FROM a.country_iso_code AND k.landing_page IS NOT DISTINCT FROM a.landing_page)
GROUP BY a.site_id
