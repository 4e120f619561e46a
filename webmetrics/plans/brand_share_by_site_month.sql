-- Branded versus all search clicks and impressions per site and month.
WITH p AS (
  SELECT site_id, report_id, request_id, page_no, fetched_at, dimensions,
         CASE WHEN json_valid(payload) THEN json_extract(payload, '$.rows') END AS rj
  FROM search_pages WHERE error IS NULL
), kept AS (
  SELECT * FROM p WHERE json_type(rj) = 'ARRAY'
), one AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, page_no ORDER BY fetched_at, site_id NULLS LAST, report_id NULLS LAST) AS n FROM kept) WHERE n = 1
), req AS (
  SELECT report_id, request_id, max(fetched_at) AS t FROM kept GROUP BY ALL
), win AS (
  SELECT request_id FROM (
    SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY t DESC, request_id DESC) AS n FROM req) WHERE n = 1
), lst AS (
  SELECT * EXCLUDE (rj),
         json_transform(rj, '[{"keys": ["VARCHAR"], "clicks": "VARCHAR", "impressions": "VARCHAR", "ctr": "VARCHAR", "position": "VARCHAR"}]') AS l
  FROM one WHERE request_id IN (SELECT request_id FROM win)
), ex AS (
  SELECT * EXCLUDE (l), generate_subscripts(l, 1) - 1 AS row_no, unnest(l) AS r FROM lst
), raw AS (
  SELECT site_id, report_id, request_id, page_no, fetched_at, dimensions, CAST(row_no AS INTEGER) AS row_no,
         r.keys[list_position(dimensions, 'date')] AS raw_date,
         r.keys[list_position(dimensions, 'country')] AS raw_country,
         r.keys[list_position(dimensions, 'device')] AS raw_device,
         r.keys[list_position(dimensions, 'page')] AS raw_page,
         r.keys[list_position(dimensions, 'query')] AS raw_query,
         TRY_CAST(r.clicks AS DOUBLE) AS clicks, TRY_CAST(r.impressions AS DOUBLE) AS impressions,
         TRY_CAST(r.ctr AS DOUBLE) AS ctr, TRY_CAST(r.position AS DOUBLE) AS position
  FROM ex
), cut AS (
  SELECT *, split_part(raw_page, '?', 1) AS page_cut, lower(raw_query) AS query FROM raw
), rows AS (
  SELECT site_id, report_id, request_id, page_no, row_no,
         CAST(try_strptime(raw_date, '%Y-%m-%d') AS DATE) AS record_date,
         upper(raw_country) AS country_iso_code, lower(raw_device) AS device,
         raw_page AS landing_page_full, query, clicks, impressions, ctr, position,
         CASE WHEN strpos(raw_page, '?') > 0 THEN split_part(raw_page, '?', 2) END AS landing_page_parameter,
         CASE WHEN regexp_matches(page_cut, '^(?:https?://)?[^/]*(/.*)') THEN regexp_extract(page_cut, '^(?:https?://)?[^/]*(/.*)', 1) ELSE page_cut END AS landing_page,
         CASE WHEN regexp_matches(raw_page, '^(?:https?://)?[^/]*(/.*)') THEN regexp_extract(raw_page, '^(?:https?://)?[^/]*(/.*)', 1) ELSE raw_page END AS landing_page_nodomain,
         regexp_matches(query, '^(?:what|why|how|does|where|which|when|can |do |who |whose |whos |who''s |is |are )') OR suffix(query, '?') AS is_question, regexp_matches(query, 'buy|cost|price|cheap|pricing|affordable') AS is_transactional, regexp_matches(query, 'best|most|cheapest| vs| v\.s\.') AS is_investigation,
         list_contains(dimensions, 'query') AS has_query
  FROM cut
), t AS (
  SELECT *, lower(regexp_extract(regexp_replace(site_id, '^sc-domain:', ''), '^([^.\-]*)', 1)) AS token FROM rows
  WHERE record_date IS NOT NULL
), b AS (SELECT *, coalesce(starts_with(query, token), false) AS br FROM t)
SELECT site_id, CAST(date_trunc('month', record_date) AS DATE) AS month, sum(clicks) AS clicks, sum(impressions) AS impressions,
       coalesce(sum(clicks) FILTER (WHERE br), 0) AS branded_clicks,
       coalesce(sum(impressions) FILTER (WHERE br), 0) AS branded_impressions,
       CASE WHEN sum(clicks) <> 0 THEN coalesce(sum(clicks) FILTER (WHERE br), 0) / sum(clicks) END AS branded_click_share
FROM b GROUP BY ALL
