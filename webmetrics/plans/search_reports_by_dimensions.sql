-- Five search reports by different dimensions, over the daily facts of two years.
WITH f AS (
  SELECT site_id, record_date, country_iso_code, device, page AS landing_page_full, lower(query) AS query,
         clicks, impressions, position * impressions AS w
  FROM {upsert_search_daily} WHERE record_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
), r AS (
  SELECT 'query' AS report, site_id, NULL::DATE AS record_date, NULL AS country_iso_code, NULL AS device,
         NULL AS landing_page_full, query, sum(clicks) AS clicks, sum(impressions) AS impressions, sum(w) AS w FROM f GROUP BY site_id, query
  UNION ALL SELECT 'date', site_id, record_date, NULL, NULL, NULL, NULL, sum(clicks), sum(impressions), sum(w) FROM f GROUP BY site_id, record_date
  UNION ALL SELECT 'date,page', site_id, record_date, NULL, NULL, landing_page_full, NULL, sum(clicks), sum(impressions), sum(w)
    FROM f GROUP BY site_id, record_date, landing_page_full
  UNION ALL SELECT 'country,device', site_id, NULL, country_iso_code, device, NULL, NULL, sum(clicks), sum(impressions), sum(w)
    FROM f GROUP BY site_id, country_iso_code, device
  UNION ALL SELECT 'page,query', site_id, NULL, NULL, NULL, landing_page_full, query, sum(clicks), sum(impressions), sum(w)
    FROM f GROUP BY site_id, landing_page_full, query
)
SELECT report, site_id, record_date, country_iso_code, device, landing_page_full, query,
       regexp_matches(query, '^(?:what|why|how|does|where|which|when|can |do |who |whose |whos |who''s |is |are )') OR suffix(query, '?') AS is_question,
       regexp_matches(query, 'buy|cost|price|cheap|pricing|affordable') AS is_transactional,
       regexp_matches(query, 'best|most|cheapest| vs| v\.s\.') AS is_investigation,
       coalesce(clicks, 0) AS clicks, coalesce(impressions, 0) AS impressions,
       CASE WHEN impressions <> 0 THEN clicks / impressions END AS ctr,
       CASE WHEN impressions <> 0 THEN w / impressions END AS position
FROM r
