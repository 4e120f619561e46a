-- Reports fetched more than once: first and latest fetch totals.
WITH p AS (
  SELECT site_id, report_id, request_id, page_no, fetched_at, dimensions,
         CASE WHEN json_valid(payload) THEN json_extract(payload, '$.rows') END AS rj
  FROM search_pages WHERE error IS NULL
), kept AS (
  SELECT * FROM p WHERE json_type(rj) = 'ARRAY'
), one AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, page_no ORDER BY fetched_at, site_id NULLS LAST, report_id NULLS LAST) AS n FROM kept) WHERE n = 1
), lst AS (
  SELECT *, json_transform(rj, '[{"clicks": "VARCHAR", "impressions": "VARCHAR"}]') AS l FROM one
), pg AS (
  SELECT site_id, report_id, request_id, fetched_at, len(l) AS n,
         coalesce(list_sum([coalesce(TRY_CAST(x.clicks AS DOUBLE), 0) for x in l]), 0) AS c,
         coalesce(list_sum([coalesce(TRY_CAST(x.impressions AS DOUBLE), 0) for x in l]), 0) AS i
  FROM lst
), f AS (
  SELECT min(site_id) AS site_id, report_id, request_id, max(fetched_at) AS t, sum(n) AS rows, sum(c) AS clicks,
         sum(i) AS impressions
  FROM pg GROUP BY report_id, request_id
), r AS (
  SELECT *, count(*) OVER (PARTITION BY report_id) AS fetches,
         row_number() OVER (PARTITION BY report_id ORDER BY t, request_id) AS a,
         row_number() OVER (PARTITION BY report_id ORDER BY t DESC, request_id DESC) AS z
  FROM f
)
SELECT min(x.site_id) OVER (PARTITION BY x.report_id) AS site_id, x.report_id, x.fetches, x.request_id AS first_request_id, y.request_id AS latest_request_id,
       x.rows AS rows_first, y.rows AS rows_latest, x.clicks AS clicks_first, y.clicks AS clicks_latest,
       x.impressions AS impressions_first, y.impressions AS impressions_latest
FROM r x JOIN r y ON x.report_id = y.report_id AND x.a = 1 AND y.z = 1
WHERE x.fetches >= 2
