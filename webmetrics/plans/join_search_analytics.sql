-- Search clicks and impressions next to analytics sessions and revenue per site, country and landing page.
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
), th AS (
  SELECT DISTINCT hit_id, site_id, dateHourMinute, landingPagePlusQueryString AS lpq, sessionSourceMedium AS ssm,
         countryId, clientId, itemRevenue, itemQuantity, sessions, transactions
  FROM traffic_hits
  WHERE regexp_full_match(dateHourMinute, '[0-9]{12}')
), cc AS (
  SELECT alpha_2, min(alpha_3) AS alpha_3 FROM country_codes GROUP BY alpha_2
), d AS (
  SELECT h.*, CAST(try_strptime(substr(dateHourMinute, 1, 8), '%Y%m%d') AS DATE) AS record_date,
         split_part(lpq, '?', 1) AS lp_cut,
         regexp_replace(split_part(ssm, '/', 1), '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') AS source,
         CASE WHEN strpos(ssm, '/') > 0
              THEN regexp_replace(split_part(ssm, '/', 2), '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') END AS medium,
         coalesce(cc.alpha_3, 'ZZZ') AS country_iso_code
  FROM th h LEFT JOIN cc ON h.countryId = cc.alpha_2
), tr AS (
SELECT site_id, record_date,
       CASE WHEN regexp_matches(lp_cut, '^(?:https?://)?[^/]*(/.*)')
            THEN regexp_extract(lp_cut, '^(?:https?://)?[^/]*(/.*)', 1) ELSE lp_cut END AS landing_page,
       source, medium, country_iso_code,
       sum(coalesce(itemRevenue, 0)) AS item_revenue,
       sum(coalesce(itemQuantity, 0)) AS item_quantity,
       sum(coalesce(sessions, 0)) AS sessions,
       sum(coalesce(transactions, 0)) AS transactions,
       count(DISTINCT clientId) AS users
FROM d
WHERE record_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
GROUP BY ALL
), s AS (
  SELECT site_id, country_iso_code, landing_page, sum(clicks) AS clicks, sum(impressions) AS impressions FROM rows GROUP BY ALL
), a AS (
  SELECT site_id, country_iso_code, landing_page, sum(sessions) AS sessions, sum(item_revenue) AS item_revenue FROM tr GROUP BY ALL
)
SELECT coalesce(s.site_id, a.site_id) AS site_id, coalesce(s.country_iso_code, a.country_iso_code) AS country_iso_code,
       coalesce(s.landing_page, a.landing_page) AS landing_page, coalesce(s.clicks, 0) AS clicks,
       coalesce(s.impressions, 0) AS impressions, coalesce(a.sessions, 0) AS sessions, coalesce(a.item_revenue, 0) AS item_revenue
FROM s FULL OUTER JOIN a ON s.site_id IS NOT DISTINCT FROM a.site_id
  AND s.country_iso_code IS NOT DISTINCT FROM a.country_iso_code AND s.landing_page IS NOT DISTINCT FROM a.landing_page
