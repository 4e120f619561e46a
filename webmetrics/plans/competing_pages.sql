-- Pages of one site that compete for the same query.
WITH f AS (
  SELECT site_id, lower(query) AS query, CASE WHEN regexp_matches(split_part(page, '?', 1), '^(?:https?://)?[^/]*(/.*)') THEN regexp_extract(split_part(page, '?', 1), '^(?:https?://)?[^/]*(/.*)', 1) ELSE split_part(page, '?', 1) END AS landing_page, clicks, impressions, position
  FROM {upsert_search_daily} WHERE query IS NOT NULL AND page IS NOT NULL
), p AS (
  SELECT site_id, query, landing_page, sum(clicks) AS clicks, sum(impressions) AS impressions, sum(position * impressions) / sum(impressions) AS position
  FROM f GROUP BY ALL HAVING sum(impressions) > 0
), r AS (
  SELECT *, count(*) OVER q AS pages, row_number() OVER (q ORDER BY clicks DESC, impressions DESC, landing_page) AS page_rank, sum(clicks) OVER q AS all_clicks
  FROM p WINDOW q AS (PARTITION BY site_id, query)
)
SELECT site_id, query, landing_page, pages, page_rank, clicks, impressions, position, CASE WHEN all_clicks <> 0 THEN clicks / all_clicks END AS click_share
FROM r WHERE pages > 1
