-- Clicks of pages and queries next to those that their positions would usually earn on the site.
WITH f AS (
  SELECT site_id, lower(query) AS query, CASE WHEN regexp_matches(split_part(page, '?', 1), '^(?:https?://)?[^/]*(/.*)') THEN regexp_extract(split_part(page, '?', 1), '^(?:https?://)?[^/]*(/.*)', 1) ELSE split_part(page, '?', 1) END AS landing_page, clicks, impressions, position,
         CASE WHEN position <= 5 THEN 1 WHEN position <= 10 THEN 2 WHEN position <= 20 THEN 3 WHEN position <= 40 THEN 4 WHEN position <= 80 THEN 5 ELSE 6 END AS band
  FROM {upsert_search_daily} WHERE position > 0 AND impressions > 0
), b AS (SELECT site_id, band, sum(clicks) / sum(impressions) AS rate FROM f GROUP BY ALL)
SELECT f.site_id, landing_page, query, sum(clicks) AS clicks, sum(impressions) AS impressions,
       sum(position * impressions) / sum(impressions) AS position, sum(impressions * rate) AS expected_clicks
FROM f JOIN b ON f.site_id = b.site_id AND f.band = b.band GROUP BY f.site_id, landing_page, query
