-- Keywords grouped into families connected through close variants.
WITH RECURSIVE kp AS (
  SELECT request_id, site_id, page_no, fetched_at, location_codes, endpoint, CAST(fetched_at AS DATE) AS date_obtained,
         array_to_string(location_codes, '-') AS country_iso_code,
         CASE WHEN json_valid(payload) THEN json_transform(payload, '{"results": [{"text": "VARCHAR", "close_variants": ["VARCHAR"], "keyword_metrics": {"avg_monthly_searches": "VARCHAR", "competition": "VARCHAR", "competition_index": "VARCHAR", "low_top_of_page_bid_micros": "VARCHAR", "high_top_of_page_bid_micros": "VARCHAR", "monthly_search_volumes": [{"monthly_searches": "VARCHAR", "year": "VARCHAR", "month": "VARCHAR"}]}, "keyword_idea_metrics": {"avg_monthly_searches": "VARCHAR", "competition": "VARCHAR", "competition_index": "VARCHAR", "low_top_of_page_bid_micros": "VARCHAR", "high_top_of_page_bid_micros": "VARCHAR", "monthly_search_volumes": [{"monthly_searches": "VARCHAR", "year": "VARCHAR", "month": "VARCHAR"}]}}], "metrics": [{"search_query": "VARCHAR", "keyword_metrics": {"avg_monthly_searches": "VARCHAR", "competition": "VARCHAR", "competition_index": "VARCHAR", "low_top_of_page_bid_micros": "VARCHAR", "high_top_of_page_bid_micros": "VARCHAR", "monthly_search_volumes": [{"monthly_searches": "VARCHAR", "year": "VARCHAR", "month": "VARCHAR"}]}}], "keyword_forecasts": [{"keyword_plan_ad_group_keyword": "VARCHAR", "keyword_forecast": {"impressions": "VARCHAR", "clicks": "VARCHAR", "ctr": "VARCHAR", "average_cpc": "VARCHAR", "cost_micros": "VARCHAR"}}]}') END AS j
  FROM keyword_pages WHERE error IS NULL AND endpoint IN ('historical')
), res AS (
  SELECT unnest(j.results) AS e FROM kp
), ed AS (
  SELECT trim(lower(e.text)) AS a, trim(lower(unnest(e.close_variants))) AS b FROM res
), nodes AS (
  SELECT a AS node FROM ed WHERE a IS NOT NULL AND a <> '' UNION SELECT b FROM ed WHERE b IS NOT NULL AND b <> ''
  UNION SELECT trim(lower(e.text)) FROM res WHERE e.text IS NOT NULL AND trim(lower(e.text)) <> ''
), e2 AS (
  SELECT a, b FROM ed WHERE a IS NOT NULL AND a <> '' AND b IS NOT NULL AND b <> '' AND a <> b
  UNION SELECT b, a FROM ed WHERE a IS NOT NULL AND a <> '' AND b IS NOT NULL AND b <> '' AND a <> b
), reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION SELECT reach.node, e2.b FROM reach JOIN e2 ON e2.a = reach.other
), fam AS (SELECT node, min(other) AS family FROM reach GROUP BY node)
SELECT node AS keyword, family, count(*) OVER (PARTITION BY family) AS family_size FROM fam
