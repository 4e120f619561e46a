-- Every landed search row with its keys spread over the named dimensions.
WITH p AS (
  SELECT *, CASE WHEN json_valid(payload) THEN json_transform(payload,
         '{"rows": [{"keys": ["VARCHAR"], "clicks": "VARCHAR", "impressions": "VARCHAR", "ctr": "VARCHAR", "position": "VARCHAR"}], "responseAggregationType": "VARCHAR"}') END AS j
  FROM search_pages WHERE error IS NULL
), k AS (
  SELECT * FROM p WHERE j.rows IS NOT NULL
), ex AS (
  SELECT *, generate_subscripts(j.rows, 1) - 1 AS row_no, unnest(j.rows) AS r FROM k
)
SELECT site_id, report_id, request_id, page_no, fetched_at, CAST(row_no AS INTEGER) AS row_no, search_type,
       j.responseAggregationType AS response_aggregation_type,
       r.keys[list_position(dimensions, 'date')] AS date, r.keys[list_position(dimensions, 'country')] AS country,
       r.keys[list_position(dimensions, 'device')] AS device, r.keys[list_position(dimensions, 'page')] AS page,
       r.keys[list_position(dimensions, 'query')] AS query,
       TRY_CAST(r.clicks AS DOUBLE) AS clicks, TRY_CAST(r.impressions AS DOUBLE) AS impressions,
       TRY_CAST(r.ctr AS DOUBLE) AS ctr, TRY_CAST(r.position AS DOUBLE) AS position
FROM ex
