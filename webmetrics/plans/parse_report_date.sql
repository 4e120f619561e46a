-- Distinct analytics date values that are valid yyyyMMdd dates.
WITH g4 AS (
  SELECT site_id, report_id, request_id, page_no, fetched_at, start_date, end_date,
         json_transform(payload, '{"dimension_headers": [{"name": "VARCHAR"}], "metric_headers": [{"name": "VARCHAR"}], "rows": [{"dimension_values": [{"value": "VARCHAR"}], "metric_values": [{"value": "VARCHAR"}]}], "row_count": "VARCHAR", "metadata": {"currency_code": "VARCHAR", "time_zone": "VARCHAR"}, "property_quota": {"tokens_per_day": {"consumed": "VARCHAR", "remaining": "VARCHAR"}, "tokens_per_hour": {"consumed": "VARCHAR", "remaining": "VARCHAR"}}}') AS j
  FROM analytics_pages WHERE error IS NULL AND json_valid(payload)
), g4k AS (SELECT * FROM g4 WHERE j.metric_headers IS NOT NULL), g3 AS (
  SELECT site_id, report_id, request_id, page_no, fetched_at, start_date, end_date,
         json_transform(payload, '{"reports": [{"columnHeader": {"dimensions": ["VARCHAR"], "metricHeader": {"metricHeaderEntries": [{"name": "VARCHAR"}]}}, "data": {"rows": [{"dimensions": ["VARCHAR"], "metrics": [{"values": ["VARCHAR"]}]}]}, "nextPageToken": "VARCHAR"}]}').reports AS reps
  FROM analytics_pages WHERE error IS NULL AND json_valid(payload)
), g3k AS (SELECT * EXCLUDE (reps), reps[1] AS r0 FROM g3 WHERE reps IS NOT NULL), s4x AS (
  SELECT *, generate_subscripts(j.rows, 1) - 1 AS row_no, unnest(j.rows) AS r FROM g4k
), s4 AS (
  SELECT site_id, report_id, request_id, page_no, fetched_at, start_date, end_date, CAST(row_no AS INTEGER) AS row_no,
         map_from_entries(list_filter(list_transform(j.dimension_headers, lambda h, i: {'key': h.name, 'value': r.dimension_values[i].value}), lambda e: e.key IS NOT NULL)) AS dimensions,
         map_from_entries(list_filter(list_transform(j.metric_headers, lambda h, i: {'key': h.name, 'value': TRY_CAST(r.metric_values[i].value AS DOUBLE)}), lambda e: e.key IS NOT NULL)) AS metrics
  FROM s4x
), s3x AS (
  SELECT *, generate_subscripts(r0.data.rows, 1) - 1 AS row_no, unnest(r0.data.rows) AS r FROM g3k
), s3 AS (
  SELECT site_id, report_id, request_id, page_no, fetched_at, start_date, end_date, CAST(row_no AS INTEGER) AS row_no,
         map_from_entries(list_filter(list_transform(r0.columnHeader.dimensions, lambda h, i: {'key': regexp_replace(h, '^ga:', ''), 'value': r.dimensions[i]}), lambda e: e.key IS NOT NULL)) AS dimensions,
         map_from_entries(list_filter(list_transform(r0.columnHeader.metricHeader.metricHeaderEntries, lambda h, i: {'key': regexp_replace(h.name, '^ga:', ''), 'value': TRY_CAST(r.metrics[1]."values"[i] AS DOUBLE)}), lambda e: e.key IS NOT NULL)) AS metrics,
         r0.nextPageToken AS next_page_token
  FROM s3x
), s AS (
  SELECT * FROM s4 UNION ALL BY NAME SELECT * EXCLUDE (next_page_token) FROM s3
), v AS (
  SELECT DISTINCT coalesce(dimensions['date'], dimensions['ga:date']) AS value FROM s
)
SELECT value, CAST(try_strptime(value, '%Y%m%d') AS DATE) AS record_date FROM v
WHERE regexp_full_match(value, '[0-9]{8}') AND try_strptime(value, '%Y%m%d') IS NOT NULL
