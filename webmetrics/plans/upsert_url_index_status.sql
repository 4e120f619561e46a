-- Current index status per URL from its newest successful inspection.
WITH ip AS (
  SELECT *, CASE WHEN error IS NULL AND json_valid(payload) THEN json_transform(payload, '{"inspectionResult": {"indexStatusResult": {"verdict": "VARCHAR", "coverageState": "VARCHAR", "robotsTxtState": "VARCHAR", "indexingState": "VARCHAR", "lastCrawlTime": "VARCHAR", "pageFetchState": "VARCHAR", "googleCanonical": "VARCHAR", "userCanonical": "VARCHAR", "sitemap": ["VARCHAR"], "referringUrls": ["VARCHAR"], "crawledAs": "VARCHAR"}, "mobileUsabilityResult": {"verdict": "VARCHAR"}}}').inspectionResult END AS i
  FROM inspection_pages
), cand AS (
  SELECT DISTINCT url, request_id, fetched_at, site_id, i.indexStatusResult.verdict AS verdict,
         i.indexStatusResult.coverageState AS coverage_state, i.indexStatusResult.indexingState AS indexing_state,
         i.indexStatusResult.pageFetchState AS page_fetch_state, i.indexStatusResult.googleCanonical AS google_canonical,
         coalesce(try_strptime(i.indexStatusResult.lastCrawlTime, '%Y-%m-%dT%H:%M:%SZ'), try_strptime(i.indexStatusResult.lastCrawlTime, '%Y-%m-%dT%H:%M:%S.%fZ')) AS last_crawl_time, i.mobileUsabilityResult.verdict AS mobile_verdict
  FROM ip WHERE i.indexStatusResult IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, request_id DESC) AS n,
         count(DISTINCT request_id) OVER (PARTITION BY url) AS inspections
  FROM cand
)
SELECT url, site_id, verdict, coverage_state, indexing_state, page_fetch_state, google_canonical, last_crawl_time,
       mobile_verdict, fetched_at AS inspected_at, inspections
FROM r WHERE n = 1
