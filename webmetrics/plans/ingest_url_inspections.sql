-- One typed row per URL inspection call.
WITH ip AS (
  SELECT *, CASE WHEN error IS NULL AND json_valid(payload) THEN json_transform(payload, '{"inspectionResult": {"indexStatusResult": {"verdict": "VARCHAR", "coverageState": "VARCHAR", "robotsTxtState": "VARCHAR", "indexingState": "VARCHAR", "lastCrawlTime": "VARCHAR", "pageFetchState": "VARCHAR", "googleCanonical": "VARCHAR", "userCanonical": "VARCHAR", "sitemap": ["VARCHAR"], "referringUrls": ["VARCHAR"], "crawledAs": "VARCHAR"}, "mobileUsabilityResult": {"verdict": "VARCHAR"}}}').inspectionResult END AS i
  FROM inspection_pages
), c AS (SELECT *, split_part(url, '?', 1) AS url_cut FROM ip)
SELECT request_id, site_id, url AS url_full, CASE WHEN regexp_matches(url_cut, '^(?:https?://)?[^/]*(/.*)') THEN regexp_extract(url_cut, '^(?:https?://)?[^/]*(/.*)', 1) ELSE url_cut END AS url,
       CASE WHEN strpos(url, '?') > 0 THEN split_part(url, '?', 2) END AS url_parameter,
       CASE WHEN regexp_matches(url, '^(?:https?://)?[^/]*(/.*)') THEN regexp_extract(url, '^(?:https?://)?[^/]*(/.*)', 1) ELSE url END AS url_nodomain,
       CAST(fetched_at AS DATE) AS record_date, strftime(fetched_at, '%H:%M:%S') AS record_time,
       CASE WHEN error IS NOT NULL THEN error WHEN i IS NOT NULL THEN 'success' ELSE 'empty' END AS response,
       i.indexStatusResult.verdict AS index_status_result_verdict, i.indexStatusResult.coverageState AS coverage_state,
       i.indexStatusResult.robotsTxtState AS robotstxt_state, i.indexStatusResult.indexingState AS indexing_state,
       coalesce(try_strptime(i.indexStatusResult.lastCrawlTime, '%Y-%m-%dT%H:%M:%SZ'), try_strptime(i.indexStatusResult.lastCrawlTime, '%Y-%m-%dT%H:%M:%S.%fZ')) AS last_crawl_time,
       i.indexStatusResult.pageFetchState AS page_fetch_state, i.indexStatusResult.googleCanonical AS google_canonical,
       i.indexStatusResult.userCanonical AS user_canonical, i.indexStatusResult.sitemap AS sitemap,
       i.indexStatusResult.referringUrls AS referring_urls, i.indexStatusResult.crawledAs AS crawled_as,
       i.mobileUsabilityResult.verdict AS mobile_usability_result_verdict
FROM c
