-- Monthly searched volume per market and keyword next to the search impressions and clicks earned.
WITH kp AS (
  SELECT request_id, site_id, page_no, fetched_at, location_codes, endpoint, CAST(fetched_at AS DATE) AS date_obtained,
         array_to_string(location_codes, '-') AS country_iso_code,
         CASE WHEN json_valid(payload) THEN json_transform(payload, '{"results": [{"text": "VARCHAR", "close_variants": ["VARCHAR"], "keyword_metrics": {"avg_monthly_searches": "VARCHAR", "competition": "VARCHAR", "competition_index": "VARCHAR", "low_top_of_page_bid_micros": "VARCHAR", "high_top_of_page_bid_micros": "VARCHAR", "monthly_search_volumes": [{"monthly_searches": "VARCHAR", "year": "VARCHAR", "month": "VARCHAR"}]}, "keyword_idea_metrics": {"avg_monthly_searches": "VARCHAR", "competition": "VARCHAR", "competition_index": "VARCHAR", "low_top_of_page_bid_micros": "VARCHAR", "high_top_of_page_bid_micros": "VARCHAR", "monthly_search_volumes": [{"monthly_searches": "VARCHAR", "year": "VARCHAR", "month": "VARCHAR"}]}}], "metrics": [{"search_query": "VARCHAR", "keyword_metrics": {"avg_monthly_searches": "VARCHAR", "competition": "VARCHAR", "competition_index": "VARCHAR", "low_top_of_page_bid_micros": "VARCHAR", "high_top_of_page_bid_micros": "VARCHAR", "monthly_search_volumes": [{"monthly_searches": "VARCHAR", "year": "VARCHAR", "month": "VARCHAR"}]}}], "keyword_forecasts": [{"keyword_plan_ad_group_keyword": "VARCHAR", "keyword_forecast": {"impressions": "VARCHAR", "clicks": "VARCHAR", "ctr": "VARCHAR", "average_cpc": "VARCHAR", "cost_micros": "VARCHAR"}}]}') END AS j
  FROM keyword_pages WHERE error IS NULL AND endpoint IN ('historical')
), hres AS (
  SELECT kp.* EXCLUDE (j), generate_subscripts(j.results, 1) - 1 AS position, unnest(j.results) AS e FROM kp WHERE endpoint = 'historical'
), pres AS (
  SELECT kp.* EXCLUDE (j), generate_subscripts(j.metrics, 1) - 1 AS position, unnest(j.metrics) AS e FROM kp WHERE endpoint = 'plan_historical'
), hist AS (
  SELECT request_id, page_no, fetched_at, location_codes, endpoint, date_obtained, country_iso_code, CAST(position AS INTEGER) AS position,
         e.text AS query, e.close_variants AS close_variants, TRY_CAST(e.keyword_metrics.avg_monthly_searches AS BIGINT) AS avg_searches, e.keyword_metrics.competition AS competition,
         TRY_CAST(e.keyword_metrics.competition_index AS BIGINT) AS competition_index,
         TRY_CAST(e.keyword_metrics.low_top_of_page_bid_micros AS BIGINT) AS low_top_of_page_bid_micros,
         TRY_CAST(e.keyword_metrics.high_top_of_page_bid_micros AS BIGINT) AS high_top_of_page_bid_micros,
         list_transform(coalesce(e.keyword_metrics.monthly_search_volumes, []), lambda v: TRY_CAST(v.monthly_searches AS BIGINT)) AS volume_trend,
         list_transform(coalesce(e.keyword_metrics.monthly_search_volumes, []), lambda v: TRY_CAST(v.year AS INTEGER)) AS yrs,
         list_transform(coalesce(e.keyword_metrics.monthly_search_volumes, []), lambda v: TRY_CAST(v.month AS INTEGER)) AS months
  FROM hres
  UNION ALL
  SELECT request_id, page_no, fetched_at, location_codes, endpoint, date_obtained, country_iso_code, CAST(position AS INTEGER) AS position,
         e.search_query AS query, NULL AS close_variants, TRY_CAST(e.keyword_metrics.avg_monthly_searches AS BIGINT) AS avg_searches, e.keyword_metrics.competition AS competition,
         TRY_CAST(e.keyword_metrics.competition_index AS BIGINT) AS competition_index,
         TRY_CAST(e.keyword_metrics.low_top_of_page_bid_micros AS BIGINT) AS low_top_of_page_bid_micros,
         TRY_CAST(e.keyword_metrics.high_top_of_page_bid_micros AS BIGINT) AS high_top_of_page_bid_micros,
         list_transform(coalesce(e.keyword_metrics.monthly_search_volumes, []), lambda v: TRY_CAST(v.monthly_searches AS BIGINT)) AS volume_trend,
         list_transform(coalesce(e.keyword_metrics.monthly_search_volumes, []), lambda v: TRY_CAST(v.year AS INTEGER)) AS yrs,
         list_transform(coalesce(e.keyword_metrics.monthly_search_volumes, []), lambda v: TRY_CAST(v.month AS INTEGER)) AS months
  FROM pres
), names AS (
  SELECT *, list_concat([query], coalesce(close_variants, [])) AS nm FROM hist
), kw AS (
  SELECT names.* EXCLUDE (nm), generate_subscripts(nm, 1) - 1 AS vpos, unnest(nm) AS keyword FROM names
), ret AS (
  SELECT request_id, page_no, fetched_at, date_obtained, country_iso_code, query, keyword,
         CASE WHEN len(volume_trend) = 0 THEN 'NO_VOLUME_DATA' ELSE 'OBTAINED' END AS status,
         avg_searches, competition, competition_index, low_top_of_page_bid_micros, high_top_of_page_bid_micros,
         CASE WHEN len(volume_trend) = 0 THEN [0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0]::BIGINT[] ELSE volume_trend END AS volume_trend, yrs, months,
         position AS pos, CAST(vpos AS INTEGER) AS vpos, len(volume_trend) = 0 AS zf
  FROM kw
), asked AS (SELECT DISTINCT request_id, keyword FROM keyword_requests
), miss AS (
  SELECT m.request_id, m.page_no, m.fetched_at, m.date_obtained, m.country_iso_code, '' AS query, a.keyword,
         'NOT_OBTAINED' AS status, CAST(0 AS BIGINT) AS avg_searches, '' AS competition, CAST(NULL AS BIGINT) AS competition_index,
         CAST(0 AS BIGINT) AS low_top_of_page_bid_micros, CAST(0 AS BIGINT) AS high_top_of_page_bid_micros,
         [0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0]::BIGINT[] AS volume_trend, CAST([] AS INTEGER[]) AS yrs, CAST([] AS INTEGER[]) AS months,
         CAST(NULL AS INTEGER) AS pos, CAST(NULL AS INTEGER) AS vpos, true AS zf
  FROM kp m JOIN asked a ON a.request_id = m.request_id
  WHERE NOT EXISTS (SELECT 1 FROM ret r WHERE r.request_id = m.request_id AND r.page_no = m.page_no
                    AND r.fetched_at = m.fetched_at AND r.keyword = a.keyword)
), src AS (SELECT * FROM ret UNION ALL BY NAME SELECT * FROM miss
), met AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, row_number() OVER (PARTITION BY country_iso_code, query, keyword
                                 ORDER BY fetched_at, request_id, coalesce(pos, 2147483647), coalesce(vpos, 2147483647)) AS n FROM src) WHERE n = 1
), realpts AS (
  SELECT src.*, generate_subscripts(volume_trend, 1) - 1 AS point, unnest(volume_trend) AS pv, unnest(yrs) AS y, unnest(months) AS mo
  FROM src WHERE NOT zf
), zeropts AS (
  SELECT src.*, t.i AS point, CAST(0 AS BIGINT) AS pv,
         CAST(date_trunc('month', date_obtained) - INTERVAL (12 - t.i) MONTH + INTERVAL 14 DAY AS DATE) AS rd
  FROM src, range(12) t(i) WHERE zf
), pts AS (
  SELECT * EXCLUDE (y, mo), make_date(y, mo - 1, 15) AS rd FROM realpts WHERE mo BETWEEN 2 AND 13 AND y IS NOT NULL
  UNION ALL BY NAME SELECT * FROM zeropts
), mon AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, row_number() OVER (PARTITION BY country_iso_code, query, keyword, rd
                                 ORDER BY fetched_at, request_id, coalesce(pos, 2147483647), coalesce(vpos, 2147483647), point) AS n FROM pts) WHERE n = 1
), latest AS (SELECT country_iso_code, query, keyword, max(rd) AS lt FROM mon GROUP BY ALL
), kmon AS (
SELECT mon.country_iso_code, mon.date_obtained, mon.query, mon.keyword, mon.status, mon.rd AS record_date, mon.pv AS volume,
       CASE WHEN mon.rd = l.lt THEN met.competition END AS competition,
       CASE WHEN mon.rd = l.lt THEN met.competition_index END AS competition_index
FROM mon
JOIN latest l ON l.country_iso_code IS NOT DISTINCT FROM mon.country_iso_code
  AND l.query IS NOT DISTINCT FROM mon.query AND l.keyword IS NOT DISTINCT FROM mon.keyword
LEFT JOIN met ON met.country_iso_code IS NOT DISTINCT FROM mon.country_iso_code
  AND met.query IS NOT DISTINCT FROM mon.query AND met.keyword IS NOT DISTINCT FROM mon.keyword
), p AS (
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
), demand AS (
  SELECT country_iso_code, keyword, CAST(date_trunc('month', record_date) AS DATE) AS month, max(volume) AS volume
  FROM kmon WHERE strpos(country_iso_code, '-') = 0 GROUP BY ALL
), srch AS (
  SELECT country_iso_code, query AS keyword, CAST(date_trunc('month', record_date) AS DATE) AS month,
         sum(impressions) AS impressions, sum(clicks) AS clicks
  FROM rows GROUP BY ALL
)
SELECT d.country_iso_code, d.keyword, d.month, d.volume, coalesce(s.impressions, 0) AS impressions, coalesce(s.clicks, 0) AS clicks,
       CASE WHEN d.volume <> 0 THEN coalesce(s.impressions, 0) / d.volume END AS impression_share
FROM demand d LEFT JOIN srch s ON s.country_iso_code = d.country_iso_code AND s.keyword = d.keyword AND s.month = d.month
