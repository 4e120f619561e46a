-- Per newer-generation request: pages, rows, first-page totals and last-page quota.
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
), g4k AS (SELECT * FROM g4 WHERE j.metric_headers IS NOT NULL)
SELECT request_id, min(site_id) AS site_id, count(DISTINCT page_no) AS pages,
       sum(coalesce(len(j.rows), 0)) AS rows_received,
       arg_min(TRY_CAST(j.row_count AS BIGINT), page_no) AS row_count,
       arg_min(j.metadata.currency_code, page_no) AS currency_code,
       arg_min(j.metadata.time_zone, page_no) AS time_zone,
       arg_max(TRY_CAST(j.property_quota.tokens_per_day.consumed AS BIGINT), page_no) AS day_consumed,
       arg_max(TRY_CAST(j.property_quota.tokens_per_day.remaining AS BIGINT), page_no) AS day_remaining,
       arg_max(TRY_CAST(j.property_quota.tokens_per_hour.consumed AS BIGINT), page_no) AS hour_consumed,
       arg_max(TRY_CAST(j.property_quota.tokens_per_hour.remaining AS BIGINT), page_no) AS hour_remaining
FROM g4k GROUP BY request_id
