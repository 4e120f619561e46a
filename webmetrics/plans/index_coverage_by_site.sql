-- URLs per site, index verdict and coverage state of their newest inspection.
WITH ip AS (
  SELECT *, CASE WHEN error IS NULL AND json_valid(payload) THEN json_transform(payload, '{"inspectionResult": {"indexStatusResult": {"verdict": "VARCHAR", "coverageState": "VARCHAR", "robotsTxtState": "VARCHAR", "indexingState": "VARCHAR", "lastCrawlTime": "VARCHAR", "pageFetchState": "VARCHAR", "googleCanonical": "VARCHAR", "userCanonical": "VARCHAR", "sitemap": ["VARCHAR"], "referringUrls": ["VARCHAR"], "crawledAs": "VARCHAR"}, "mobileUsabilityResult": {"verdict": "VARCHAR"}}}').inspectionResult END AS i
  FROM inspection_pages
), li AS (
  SELECT * FROM (
    SELECT site_id, url, fetched_at, request_id, i.indexStatusResult.verdict AS verdict,
           i.indexStatusResult.coverageState AS coverage_state, coalesce(try_strptime(i.indexStatusResult.lastCrawlTime, '%Y-%m-%dT%H:%M:%SZ'), try_strptime(i.indexStatusResult.lastCrawlTime, '%Y-%m-%dT%H:%M:%S.%fZ')) AS last_crawl_time,
           row_number() OVER (PARTITION BY site_id, url ORDER BY fetched_at DESC, request_id DESC) AS n
    FROM ip) WHERE n = 1
)
SELECT site_id, verdict, coverage_state, count(*) AS urls FROM li GROUP BY ALL
