-- Keyword history pipeline, metrics table.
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
)
SELECT met.date_obtained, met.country_iso_code, met.query, met.keyword, met.status, met.avg_searches, met.competition,
       met.competition_index, met.low_top_of_page_bid_micros, met.high_top_of_page_bid_micros, met.volume_trend,
       (CASE WHEN (CASE WHEN len(met.volume_trend) > 0 THEN (CASE WHEN list_count(met.volume_trend) = len(met.volume_trend) THEN CAST(list_sum(met.volume_trend) AS DOUBLE) END) / len(met.volume_trend) END) <> 0 AND (CASE WHEN len(met.volume_trend) >= 3 THEN (met.volume_trend[len(met.volume_trend)] - met.volume_trend[len(met.volume_trend) - 2]) / 2.0 WHEN len(met.volume_trend) = 2 THEN CAST(met.volume_trend[2] - met.volume_trend[1] AS DOUBLE) END) IS NOT NULL THEN round_even((CASE WHEN len(met.volume_trend) >= 3 THEN (met.volume_trend[len(met.volume_trend)] - met.volume_trend[len(met.volume_trend) - 2]) / 2.0 WHEN len(met.volume_trend) = 2 THEN CAST(met.volume_trend[2] - met.volume_trend[1] AS DOUBLE) END) / (CASE WHEN len(met.volume_trend) > 0 THEN (CASE WHEN list_count(met.volume_trend) = len(met.volume_trend) THEN CAST(list_sum(met.volume_trend) AS DOUBLE) END) / len(met.volume_trend) END), 3) END) AS volume_trend_coef,
       CASE WHEN len(met.volume_trend) >= 1 THEN met.volume_trend[len(met.volume_trend)] END AS volume,
       CASE WHEN len(met.volume_trend) >= 2 THEN met.volume_trend[len(met.volume_trend) - 1] END AS volume_last_month,
       CASE WHEN len(met.volume_trend) >= 12 THEN met.volume_trend[len(met.volume_trend) - 11] END AS volume_last_year,
       (CASE WHEN len(met.volume_trend) > 0 THEN (CASE WHEN list_count(list_slice(met.volume_trend, greatest(len(met.volume_trend) - 3 + 1, 1), len(met.volume_trend))) = len(list_slice(met.volume_trend, greatest(len(met.volume_trend) - 3 + 1, 1), len(met.volume_trend))) THEN CAST(list_sum(list_slice(met.volume_trend, greatest(len(met.volume_trend) - 3 + 1, 1), len(met.volume_trend))) AS DOUBLE) END) / len(list_slice(met.volume_trend, greatest(len(met.volume_trend) - 3 + 1, 1), len(met.volume_trend))) END) AS volume_3monthavg, (CASE WHEN len(met.volume_trend) > 0 THEN (CASE WHEN list_count(list_slice(met.volume_trend, greatest(len(met.volume_trend) - 6 + 1, 1), len(met.volume_trend))) = len(list_slice(met.volume_trend, greatest(len(met.volume_trend) - 6 + 1, 1), len(met.volume_trend))) THEN CAST(list_sum(list_slice(met.volume_trend, greatest(len(met.volume_trend) - 6 + 1, 1), len(met.volume_trend))) AS DOUBLE) END) / len(list_slice(met.volume_trend, greatest(len(met.volume_trend) - 6 + 1, 1), len(met.volume_trend))) END) AS volume_6monthavg, (CASE WHEN len(met.volume_trend) > 0 THEN (CASE WHEN list_count(list_slice(met.volume_trend, greatest(len(met.volume_trend) - 12 + 1, 1), len(met.volume_trend))) = len(list_slice(met.volume_trend, greatest(len(met.volume_trend) - 12 + 1, 1), len(met.volume_trend))) THEN CAST(list_sum(list_slice(met.volume_trend, greatest(len(met.volume_trend) - 12 + 1, 1), len(met.volume_trend))) AS DOUBLE) END) / len(list_slice(met.volume_trend, greatest(len(met.volume_trend) - 12 + 1, 1), len(met.volume_trend))) END) AS volume_12monthavg, l.lt AS record_date
FROM met LEFT JOIN latest l ON l.country_iso_code IS NOT DISTINCT FROM met.country_iso_code
  AND l.query IS NOT DISTINCT FROM met.query AND l.keyword IS NOT DISTINCT FROM met.keyword
