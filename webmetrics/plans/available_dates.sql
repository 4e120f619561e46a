-- Dates with data per site and source within the look-back window ending yesterday.
WITH p AS (
  SELECT site_id, report_id, request_id, page_no, fetched_at, dimensions,
         CASE WHEN json_valid(payload) THEN json_extract(payload, '$.rows') END AS rj
  FROM search_pages WHERE error IS NULL
), kept AS (
  SELECT * FROM p WHERE json_type(rj) = 'ARRAY'
), lst AS (
  SELECT * EXCLUDE (rj),
         json_transform(rj, '[{"keys": ["VARCHAR"], "clicks": "VARCHAR", "impressions": "VARCHAR", "ctr": "VARCHAR", "position": "VARCHAR"}]') AS l
  FROM kept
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
), days AS (
  SELECT DISTINCT site_id, 'analytics' AS source, CAST(try_strptime(substr(dateHourMinute, 1, 8), '%Y%m%d') AS DATE) AS record_date
  FROM traffic_hits WHERE regexp_full_match(dateHourMinute, '[0-9]{12}') AND try_strptime(substr(dateHourMinute, 1, 8), '%Y%m%d') IS NOT NULL
  UNION
  SELECT DISTINCT site_id, 'search', CAST(try_strptime(raw_date, '%Y-%m-%d') AS DATE) FROM raw
  WHERE list_contains(dimensions, 'date') AND try_strptime(raw_date, '%Y-%m-%d') IS NOT NULL
)
SELECT site_id, source, record_date FROM days
WHERE (source = 'analytics' AND record_date BETWEEN DATE '2024-12-31' - 1500 AND DATE '2024-12-31')
   OR (source = 'search' AND record_date BETWEEN DATE '2024-12-31' - 500 AND DATE '2024-12-31')
