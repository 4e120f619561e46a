-- Metric batches of each analytics report folded into one row per dimension tuple.
WITH one AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, page_no
                                 ORDER BY fetched_at, site_id NULLS LAST, report_id NULLS LAST) AS n
    FROM analytics_pages
    WHERE error IS NULL AND json_valid(payload)
      AND (json_transform(payload, '{"metric_headers": [{"name": "VARCHAR"}]}').metric_headers IS NOT NULL
           OR json_type(payload, '$.reports') = 'ARRAY')) WHERE n = 1
), g4 AS (
  SELECT site_id, report_id, request_id, page_no, fetched_at, start_date, end_date,
         json_transform(payload, '{"dimension_headers": [{"name": "VARCHAR"}], "metric_headers": [{"name": "VARCHAR"}], "rows": [{"dimension_values": [{"value": "VARCHAR"}], "metric_values": [{"value": "VARCHAR"}]}], "row_count": "VARCHAR", "metadata": {"currency_code": "VARCHAR", "time_zone": "VARCHAR"}, "property_quota": {"tokens_per_day": {"consumed": "VARCHAR", "remaining": "VARCHAR"}, "tokens_per_hour": {"consumed": "VARCHAR", "remaining": "VARCHAR"}}}') AS j
  FROM one WHERE error IS NULL AND json_valid(payload)
), g4k AS (SELECT * FROM g4 WHERE j.metric_headers IS NOT NULL), g3 AS (
  SELECT site_id, report_id, request_id, page_no, fetched_at, start_date, end_date,
         json_transform(payload, '{"reports": [{"columnHeader": {"dimensions": ["VARCHAR"], "metricHeader": {"metricHeaderEntries": [{"name": "VARCHAR"}]}}, "data": {"rows": [{"dimensions": ["VARCHAR"], "metrics": [{"values": ["VARCHAR"]}]}]}, "nextPageToken": "VARCHAR"}]}').reports AS reps
  FROM one WHERE error IS NULL AND json_valid(payload)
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
), r AS (
  SELECT report_id, site_id, request_id, map_from_entries(list_sort(map_entries(dimensions))) AS d, map_entries(metrics) AS me FROM s
), names AS (
  SELECT DISTINCT report_id, unnest(list_transform(j.metric_headers, lambda h: h.name)) AS name FROM g4k
  UNION SELECT DISTINCT report_id, regexp_replace(unnest(list_transform(r0.columnHeader.metricHeader.metricHeaderEntries, lambda h: h.name)), '^ga:', '') FROM g3k
), vals AS (
  SELECT report_id, d, unnest(me) AS e FROM r
), sums AS (
  SELECT report_id, d, e.key AS name, sum(coalesce(e.value, 0.0)) AS v FROM vals GROUP BY ALL
), tup AS (
  SELECT report_id, d, min(site_id) AS site_id, CAST(count(DISTINCT request_id) AS INTEGER) AS n_batches FROM r GROUP BY ALL
), grid AS (
  SELECT t.report_id, t.d, n.name, coalesce(s.v, 0.0) AS v
  FROM tup t JOIN names n ON n.report_id = t.report_id AND n.name IS NOT NULL
  LEFT JOIN sums s ON s.report_id = t.report_id AND s.d = t.d AND s.name = n.name
), m AS (
  SELECT report_id, d, map_from_entries(list({'key': name, 'value': CAST(v AS DOUBLE)} ORDER BY name)) AS metrics FROM grid GROUP BY ALL
)
SELECT t.report_id, t.site_id, t.d AS dimensions, coalesce(m.metrics, MAP {}) AS metrics, t.n_batches
FROM tup t LEFT JOIN m ON m.report_id = t.report_id AND m.d = t.d
