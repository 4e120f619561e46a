-- One row per keyword idea with measures, trend and latest volume.
WITH kp AS (
  SELECT request_id, site_id, page_no, fetched_at, location_codes, endpoint, CAST(fetched_at AS DATE) AS date_obtained,
         array_to_string(location_codes, '-') AS country_iso_code,
         CASE WHEN json_valid(payload) THEN json_transform(payload, '{"results": [{"text": "VARCHAR", "close_variants": ["VARCHAR"], "keyword_metrics": {"avg_monthly_searches": "VARCHAR", "competition": "VARCHAR", "competition_index": "VARCHAR", "low_top_of_page_bid_micros": "VARCHAR", "high_top_of_page_bid_micros": "VARCHAR", "monthly_search_volumes": [{"monthly_searches": "VARCHAR", "year": "VARCHAR", "month": "VARCHAR"}]}, "keyword_idea_metrics": {"avg_monthly_searches": "VARCHAR", "competition": "VARCHAR", "competition_index": "VARCHAR", "low_top_of_page_bid_micros": "VARCHAR", "high_top_of_page_bid_micros": "VARCHAR", "monthly_search_volumes": [{"monthly_searches": "VARCHAR", "year": "VARCHAR", "month": "VARCHAR"}]}}], "metrics": [{"search_query": "VARCHAR", "keyword_metrics": {"avg_monthly_searches": "VARCHAR", "competition": "VARCHAR", "competition_index": "VARCHAR", "low_top_of_page_bid_micros": "VARCHAR", "high_top_of_page_bid_micros": "VARCHAR", "monthly_search_volumes": [{"monthly_searches": "VARCHAR", "year": "VARCHAR", "month": "VARCHAR"}]}}], "keyword_forecasts": [{"keyword_plan_ad_group_keyword": "VARCHAR", "keyword_forecast": {"impressions": "VARCHAR", "clicks": "VARCHAR", "ctr": "VARCHAR", "average_cpc": "VARCHAR", "cost_micros": "VARCHAR"}}]}') END AS j
  FROM keyword_pages WHERE error IS NULL AND endpoint IN ('ideas')
), ires AS (
  SELECT kp.* EXCLUDE (j), unnest(j.results) AS e FROM kp
), i AS (
  SELECT request_id, date_obtained, e.text AS phrase, TRY_CAST(e.keyword_idea_metrics.avg_monthly_searches AS BIGINT) AS avg_searches, e.keyword_idea_metrics.competition AS competition,
         TRY_CAST(e.keyword_idea_metrics.competition_index AS BIGINT) AS competition_index,
         TRY_CAST(e.keyword_idea_metrics.low_top_of_page_bid_micros AS BIGINT) AS low_top_of_page_bid_micros,
         TRY_CAST(e.keyword_idea_metrics.high_top_of_page_bid_micros AS BIGINT) AS high_top_of_page_bid_micros,
         list_transform(coalesce(e.keyword_idea_metrics.monthly_search_volumes, []), lambda v: TRY_CAST(v.monthly_searches AS BIGINT)) AS volume_trend,
         list_transform(coalesce(e.keyword_idea_metrics.monthly_search_volumes, []), lambda v: TRY_CAST(v.year AS INTEGER)) AS yrs,
         list_transform(coalesce(e.keyword_idea_metrics.monthly_search_volumes, []), lambda v: TRY_CAST(v.month AS INTEGER)) AS months
  FROM ires
)
SELECT request_id, date_obtained, phrase, avg_searches, competition, competition_index, low_top_of_page_bid_micros,
       high_top_of_page_bid_micros, volume_trend, (CASE WHEN (CASE WHEN len(volume_trend) > 0 THEN (CASE WHEN list_count(volume_trend) = len(volume_trend) THEN CAST(list_sum(volume_trend) AS DOUBLE) END) / len(volume_trend) END) <> 0 AND (CASE WHEN len(volume_trend) >= 3 THEN (volume_trend[len(volume_trend)] - volume_trend[len(volume_trend) - 2]) / 2.0 WHEN len(volume_trend) = 2 THEN CAST(volume_trend[2] - volume_trend[1] AS DOUBLE) END) IS NOT NULL THEN round_even((CASE WHEN len(volume_trend) >= 3 THEN (volume_trend[len(volume_trend)] - volume_trend[len(volume_trend) - 2]) / 2.0 WHEN len(volume_trend) = 2 THEN CAST(volume_trend[2] - volume_trend[1] AS DOUBLE) END) / (CASE WHEN len(volume_trend) > 0 THEN (CASE WHEN list_count(volume_trend) = len(volume_trend) THEN CAST(list_sum(volume_trend) AS DOUBLE) END) / len(volume_trend) END), 3) END) AS volume_trend_coef,
       CASE WHEN len(volume_trend) >= 1 THEN volume_trend[len(volume_trend)] END AS latest_volume
FROM i
