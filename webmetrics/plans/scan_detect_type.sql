-- Response type of every landed analytics and search page.
WITH p AS (
  SELECT 'analytics_pages' AS source, request_id, page_no, fetched_at, payload FROM analytics_pages
  UNION ALL SELECT 'search_pages', request_id, page_no, fetched_at, payload FROM search_pages
), v AS (
  SELECT *, coalesce(json_valid(payload), false) AND json_type(payload) = 'OBJECT' AS is_obj FROM p
)
SELECT source, request_id, page_no, fetched_at,
  CASE WHEN NOT is_obj THEN NULL
       WHEN json_type(payload, '$.response_type') = 'VARCHAR' THEN json_extract_string(payload, '$.response_type')
       WHEN json_exists(payload, '$.metric_headers') THEN 'GA4'
       WHEN json_type(payload, '$.reports[0].data.rows') = 'ARRAY' AND json_exists(payload, '$.reports[0].columnHeader.dimensions') THEN 'GA3'
       WHEN json_type(payload, '$.rows[0]') = 'OBJECT'
            AND list_has_all(json_keys(payload, '$.rows[0]'), ['clicks', 'impressions', 'ctr', 'position'])
            AND len(list_distinct(json_keys(payload, '$.rows[0]'))) > 4 THEN 'GSC'
  END AS response_type
FROM v
