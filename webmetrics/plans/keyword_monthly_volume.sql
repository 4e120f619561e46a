-- One row per returned keyword and series point with a valid month.
WITH kp AS (
  SELECT request_id, site_id, page_no, fetched_at, location_codes, endpoint, CAST(fetched_at AS DATE) AS date_obtained,
         array_to_string(location_codes, '-') AS country_iso_code,
         CASE WHEN json_valid(payload) THEN json_transform(payload, '{"results": [{"text": "VARCHAR", "close_variants": ["VARCHAR"], "keyword_metrics": {"avg_monthly_searches": "VARCHAR", "competition": "VARCHAR", "competition_index": "VARCHAR", "low_top_of_page_bid_micros": "VARCHAR", "high_top_of_page_bid_micros": "VARCHAR", "monthly_search_volumes": [{"monthly_searches": "VARCHAR", "year": "VARCHAR", "month": "VARCHAR"}]}, "keyword_idea_metrics": {"avg_monthly_searches": "VARCHAR", "competition": "VARCHAR", "competition_index": "VARCHAR", "low_top_of_page_bid_micros": "VARCHAR", "high_top_of_page_bid_micros": "VARCHAR", "monthly_search_volumes": [{"monthly_searches": "VARCHAR", "year": "VARCHAR", "month": "VARCHAR"}]}}], "metrics": [{"search_query": "VARCHAR", "keyword_metrics": {"avg_monthly_searches": "VARCHAR", "competition": "VARCHAR", "competition_index": "VARCHAR", "low_top_of_page_bid_micros": "VARCHAR", "high_top_of_page_bid_micros": "VARCHAR", "monthly_search_volumes": [{"monthly_searches": "VARCHAR", "year": "VARCHAR", "month": "VARCHAR"}]}}], "keyword_forecasts": [{"keyword_plan_ad_group_keyword": "VARCHAR", "keyword_forecast": {"impressions": "VARCHAR", "clicks": "VARCHAR", "ctr": "VARCHAR", "average_cpc": "VARCHAR", "cost_micros": "VARCHAR"}}]}') END AS j
  FROM keyword_pages WHERE error IS NULL AND endpoint IN ('historical', 'plan_historical')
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
), p AS (
  SELECT request_id, location_codes, position, query, generate_subscripts(volume_trend, 1) - 1 AS point,
         unnest(volume_trend) AS volume, unnest(yrs) AS y, unnest(months) AS mo FROM hist
)
SELECT request_id, location_codes, position, query, CAST(point AS INTEGER) AS point, make_date(y, mo - 1, 15) AS record_date, volume
FROM p WHERE mo BETWEEN 2 AND 13 AND y IS NOT NULL
