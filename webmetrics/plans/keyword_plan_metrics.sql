-- Keyword plan pipeline, metrics table.
WITH kp AS (
  SELECT request_id, site_id, page_no, fetched_at, location_codes, endpoint, CAST(fetched_at AS DATE) AS date_obtained,
         array_to_string(location_codes, '-') AS country_iso_code,
         CASE WHEN json_valid(payload) THEN json_transform(payload, '{"results": [{"text": "VARCHAR", "close_variants": ["VARCHAR"], "keyword_metrics": {"avg_monthly_searches": "VARCHAR", "competition": "VARCHAR", "competition_index": "VARCHAR", "low_top_of_page_bid_micros": "VARCHAR", "high_top_of_page_bid_micros": "VARCHAR", "monthly_search_volumes": [{"monthly_searches": "VARCHAR", "year": "VARCHAR", "month": "VARCHAR"}]}, "keyword_idea_metrics": {"avg_monthly_searches": "VARCHAR", "competition": "VARCHAR", "competition_index": "VARCHAR", "low_top_of_page_bid_micros": "VARCHAR", "high_top_of_page_bid_micros": "VARCHAR", "monthly_search_volumes": [{"monthly_searches": "VARCHAR", "year": "VARCHAR", "month": "VARCHAR"}]}}], "metrics": [{"search_query": "VARCHAR", "keyword_metrics": {"avg_monthly_searches": "VARCHAR", "competition": "VARCHAR", "competition_index": "VARCHAR", "low_top_of_page_bid_micros": "VARCHAR", "high_top_of_page_bid_micros": "VARCHAR", "monthly_search_volumes": [{"monthly_searches": "VARCHAR", "year": "VARCHAR", "month": "VARCHAR"}]}}], "keyword_forecasts": [{"keyword_plan_ad_group_keyword": "VARCHAR", "keyword_forecast": {"impressions": "VARCHAR", "clicks": "VARCHAR", "ctr": "VARCHAR", "average_cpc": "VARCHAR", "cost_micros": "VARCHAR"}}]}') END AS j
  FROM keyword_pages WHERE error IS NULL AND endpoint IN ('plan_historical')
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
), last AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, page_no, fetched_at, query ORDER BY position DESC) AS n FROM hist) WHERE n = 1
), asked AS (SELECT DISTINCT request_id, keyword, regexp_replace(regexp_replace(regexp_replace(CASE WHEN coalesce(language_id, '1000') = '1001' THEN regexp_replace(regexp_replace(lower(keyword), '[`‘’]+', '''', 'g'), '[^\x00-\x7F\xC4\xE4\xD6\xF6\xDC\xFC\xDF]+', ' ', 'g') ELSE regexp_replace(regexp_replace(lower(keyword), '[`‘’]+', '''', 'g'), '[^\x00-\x7F]+', ' ', 'g') END, '[!¡⁄@%^()={}:;,.+\-–—_±~“"#<>?/|*¶•ªº&\[\]\\]+', ' ', 'g'), '[\t\n\x0B\f\r\x1C-\x1F ]+', ' ', 'g'), '^ +| +$', '', 'g') AS cleaned FROM keyword_requests
), pp AS (
  SELECT kp.request_id, kp.page_no, kp.fetched_at, kp.date_obtained, kp.country_iso_code, a.keyword, a.cleaned
  FROM kp JOIN asked a ON a.request_id = kp.request_id
), req AS (
  SELECT pp.request_id, pp.page_no, pp.fetched_at, pp.date_obtained, pp.country_iso_code,
         CASE WHEN l.query IS NOT NULL THEN l.query ELSE pp.cleaned END AS query, pp.keyword,
         CASE WHEN l.query IS NOT NULL THEN 'OBTAINED' ELSE 'NOT OBTAINED' END AS status,
         CASE WHEN l.query IS NOT NULL THEN l.avg_searches ELSE 0 END AS avg_searches,
         CASE WHEN l.query IS NOT NULL THEN l.competition ELSE '' END AS competition,
         CASE WHEN l.query IS NOT NULL THEN l.competition_index END AS competition_index,
         CASE WHEN l.query IS NOT NULL THEN l.low_top_of_page_bid_micros ELSE 0 END AS low_top_of_page_bid_micros,
         CASE WHEN l.query IS NOT NULL THEN l.high_top_of_page_bid_micros ELSE 0 END AS high_top_of_page_bid_micros,
         CASE WHEN l.query IS NOT NULL THEN l.volume_trend ELSE CAST([] AS BIGINT[]) END AS volume_trend,
         CASE WHEN l.query IS NOT NULL THEN l.yrs ELSE CAST([] AS INTEGER[]) END AS yrs,
         CASE WHEN l.query IS NOT NULL THEN l.months ELSE CAST([] AS INTEGER[]) END AS months
  FROM pp LEFT JOIN last l ON l.request_id = pp.request_id AND l.page_no = pp.page_no AND l.fetched_at = pp.fetched_at
                          AND l.query = pp.cleaned
), addl AS (
  SELECT l.request_id, l.page_no, l.fetched_at, l.date_obtained, l.country_iso_code, l.query, '' AS keyword, 'ADDITIONAL' AS status,
         l.avg_searches, l.competition, l.competition_index, l.low_top_of_page_bid_micros, l.high_top_of_page_bid_micros,
         l.volume_trend, l.yrs, l.months
  FROM last l WHERE NOT EXISTS (SELECT 1 FROM pp WHERE pp.request_id = l.request_id AND pp.page_no = l.page_no
                                AND pp.fetched_at = l.fetched_at AND pp.cleaned = l.query)
), src AS (SELECT * FROM req UNION ALL BY NAME SELECT * FROM addl
), met AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, row_number() OVER (PARTITION BY country_iso_code, query, keyword ORDER BY fetched_at, request_id, page_no) AS n FROM src)
  WHERE n = 1
), realpts AS (
  SELECT src.*, generate_subscripts(volume_trend, 1) - 1 AS point, unnest(volume_trend) AS pv, unnest(yrs) AS y, unnest(months) AS mo
  FROM src
), pts AS (
  SELECT * EXCLUDE (y, mo), make_date(y, mo - 1, 15) AS rd FROM realpts WHERE mo BETWEEN 2 AND 13 AND y IS NOT NULL
), mon AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, row_number() OVER (PARTITION BY country_iso_code, query, keyword, rd ORDER BY fetched_at, request_id, page_no, point) AS n
    FROM pts) WHERE n = 1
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
