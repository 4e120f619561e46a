-- Inspections whose verdict differs from the one before of the same URL.
WITH c AS (
  SELECT DISTINCT site_id, url, request_id, fetched_at, payload->>'$.inspectionResult.indexStatusResult.verdict' AS verdict,
         payload->>'$.inspectionResult.indexStatusResult.coverageState' AS coverage_state
  FROM inspection_pages WHERE error IS NULL AND json_valid(payload) AND json_type(payload, '$.inspectionResult.indexStatusResult') = 'OBJECT'
), n AS (SELECT *, row_number() OVER (PARTITION BY site_id, url ORDER BY fetched_at, request_id) AS i FROM c), d AS (
  SELECT b.*, a.verdict AS previous_verdict, a.coverage_state AS previous_coverage_state, a.i AS before
  FROM n a JOIN n b ON a.site_id = b.site_id AND a.url = b.url AND b.i = a.i + 1 WHERE a.verdict IS DISTINCT FROM b.verdict
)
SELECT d.site_id, d.url, d.request_id, d.fetched_at AS changed_at, previous_verdict, d.verdict, previous_coverage_state, d.coverage_state,
       (SELECT min(n.fetched_at) FROM n WHERE n.site_id = d.site_id AND n.url = d.url AND n.i <= d.before AND n.i >=
         coalesce((SELECT max(e.i) FROM d e WHERE e.site_id = d.site_id AND e.url = d.url AND e.i < d.i), 1)) AS previous_since,
       coalesce(previous_verdict = 'PASS', false) AND d.verdict IS DISTINCT FROM 'PASS' AS dropped
FROM d
