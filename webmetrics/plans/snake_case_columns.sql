-- Every analytics header name (prefix removed) with its snake-case form.
WITH g4 AS (
  SELECT site_id, report_id, request_id, page_no, fetched_at, start_date, end_date,
         json_transform(payload, '{"dimension_headers": [{"name": "VARCHAR"}], "metric_headers": [{"name": "VARCHAR"}], "rows": [{"dimension_values": [{"value": "VARCHAR"}], "metric_values": [{"value": "VARCHAR"}]}], "row_count": "VARCHAR", "metadata": {"currency_code": "VARCHAR", "time_zone": "VARCHAR"}, "property_quota": {"tokens_per_day": {"consumed": "VARCHAR", "remaining": "VARCHAR"}, "tokens_per_hour": {"consumed": "VARCHAR", "remaining": "VARCHAR"}}}') AS j
  FROM analytics_pages WHERE error IS NULL AND json_valid(payload)
), g4k AS (SELECT * FROM g4 WHERE j.metric_headers IS NOT NULL), g3 AS (
  SELECT site_id, report_id, request_id, page_no, fetched_at, start_date, end_date,
         json_transform(payload, '{"reports": [{"columnHeader": {"dimensions": ["VARCHAR"], "metricHeader": {"metricHeaderEntries": [{"name": "VARCHAR"}]}}, "data": {"rows": [{"dimensions": ["VARCHAR"], "metrics": [{"values": ["VARCHAR"]}]}]}, "nextPageToken": "VARCHAR"}]}').reports AS reps
  FROM analytics_pages WHERE error IS NULL AND json_valid(payload)
), g3k AS (SELECT * EXCLUDE (reps), reps[1] AS r0 FROM g3 WHERE reps IS NOT NULL), n AS (
  SELECT unnest(list_transform(j.dimension_headers, lambda h: h.name)) AS h FROM g4k
  UNION ALL SELECT unnest(list_transform(j.metric_headers, lambda h: h.name)) FROM g4k
  UNION ALL SELECT unnest(r0.columnHeader.dimensions) FROM g3k
  UNION ALL SELECT unnest(list_transform(r0.columnHeader.metricHeader.metricHeaderEntries, lambda h: h.name)) FROM g3k
), d AS (SELECT DISTINCT regexp_replace(h, '^ga:', '') AS header FROM n WHERE h IS NOT NULL)
SELECT header, lower(substr(header, 1, 1) || regexp_replace(substr(header, 2), '([A-Z])', '_\1', 'g')) AS snake FROM d
