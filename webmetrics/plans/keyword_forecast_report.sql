-- Keyword forecasts with the plan keyword text attached.
WITH kp AS (
  SELECT request_id, site_id, page_no, fetched_at, location_codes, endpoint, CAST(fetched_at AS DATE) AS date_obtained,
         array_to_string(location_codes, '-') AS country_iso_code,
         CASE WHEN json_valid(payload) THEN json_transform(payload, '{"results": [{"text": "VARCHAR", "close_variants": ["VARCHAR"], "keyword_metrics": {"avg_monthly_searches": "VARCHAR", "competition": "VARCHAR", "competition_index": "VARCHAR", "low_top_of_page_bid_micros": "VARCHAR", "high_top_of_page_bid_micros": "VARCHAR", "monthly_search_volumes": [{"monthly_searches": "VARCHAR", "year": "VARCHAR", "month": "VARCHAR"}]}, "keyword_idea_metrics": {"avg_monthly_searches": "VARCHAR", "competition": "VARCHAR", "competition_index": "VARCHAR", "low_top_of_page_bid_micros": "VARCHAR", "high_top_of_page_bid_micros": "VARCHAR", "monthly_search_volumes": [{"monthly_searches": "VARCHAR", "year": "VARCHAR", "month": "VARCHAR"}]}}], "metrics": [{"search_query": "VARCHAR", "keyword_metrics": {"avg_monthly_searches": "VARCHAR", "competition": "VARCHAR", "competition_index": "VARCHAR", "low_top_of_page_bid_micros": "VARCHAR", "high_top_of_page_bid_micros": "VARCHAR", "monthly_search_volumes": [{"monthly_searches": "VARCHAR", "year": "VARCHAR", "month": "VARCHAR"}]}}], "keyword_forecasts": [{"keyword_plan_ad_group_keyword": "VARCHAR", "keyword_forecast": {"impressions": "VARCHAR", "clicks": "VARCHAR", "ctr": "VARCHAR", "average_cpc": "VARCHAR", "cost_micros": "VARCHAR"}}]}') END AS j
  FROM keyword_pages WHERE error IS NULL AND endpoint IN ('forecast')
), f AS (
  SELECT kp.request_id AS plan_resource_name, kp.date_obtained, unnest(j.keyword_forecasts) AS e FROM kp
), t AS (
  SELECT keyword_plan_ad_group_keyword.id AS keyword_id, min(keyword_plan_ad_group_keyword.text) AS query FROM ad_rows
  WHERE resource = 'keyword_plan_ad_group_keyword' AND keyword_plan_ad_group_keyword.id IS NOT NULL GROUP BY 1
), k AS (
  SELECT *, regexp_extract(e.keyword_plan_ad_group_keyword, '([^/]*)$', 1) AS last_part FROM f
)
SELECT plan_resource_name, date_obtained,
       CASE WHEN regexp_full_match(last_part, '[0-9]+') THEN TRY_CAST(last_part AS BIGINT) END AS keyword_id, t.query,
       TRY_CAST(e.keyword_forecast.impressions AS DOUBLE) AS impressions, TRY_CAST(e.keyword_forecast.clicks AS DOUBLE) AS clicks,
       TRY_CAST(e.keyword_forecast.ctr AS DOUBLE) AS ctr, TRY_CAST(e.keyword_forecast.average_cpc AS BIGINT) AS average_cpc,
       TRY_CAST(e.keyword_forecast.cost_micros AS BIGINT) AS cost_micros
FROM k LEFT JOIN t ON t.keyword_id = (CASE WHEN regexp_full_match(last_part, '[0-9]+') THEN TRY_CAST(last_part AS BIGINT) END)
