-- Search performance of pages and queries in 2023 and 2024 side by side.
WITH f AS (
  SELECT site_id, lower(query) AS query, CASE WHEN regexp_matches(split_part(page, '?', 1), '^(?:https?://)?[^/]*(/.*)') THEN regexp_extract(split_part(page, '?', 1), '^(?:https?://)?[^/]*(/.*)', 1) ELSE split_part(page, '?', 1) END AS landing_page, year(record_date) AS y, clicks, impressions, position
  FROM {upsert_search_daily} WHERE year(record_date) IN (2023, 2024)
), g AS (
  SELECT site_id, landing_page, query,
         coalesce(sum(clicks) FILTER (y = 2023), 0) AS clicks_before, coalesce(sum(clicks) FILTER (y = 2024), 0) AS clicks_after,
         coalesce(sum(impressions) FILTER (y = 2023), 0) AS impressions_before, coalesce(sum(impressions) FILTER (y = 2024), 0) AS impressions_after,
         sum(position * impressions) FILTER (y = 2023) AS w_before, sum(position * impressions) FILTER (y = 2024) AS w_after,
         count(*) FILTER (y = 2023) AS n_before, count(*) FILTER (y = 2024) AS n_after
  FROM f GROUP BY ALL
)
SELECT site_id, landing_page, query, clicks_before, clicks_after, clicks_after - clicks_before AS clicks_change, impressions_before, impressions_after,
       CASE WHEN impressions_before <> 0 THEN w_before / impressions_before END AS position_before,
       CASE WHEN impressions_after <> 0 THEN w_after / impressions_after END AS position_after,
       CASE WHEN n_before = 0 THEN 'new' WHEN n_after = 0 THEN 'lost' ELSE 'kept' END AS status
FROM g
