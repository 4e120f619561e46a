-- Analytics landing-page values: host stripped first, then page and parameter.
WITH v AS (SELECT DISTINCT landingPagePlusQueryString AS value FROM traffic_hits WHERE landingPagePlusQueryString IS NOT NULL),
f AS (
  SELECT value, CASE WHEN regexp_matches(value, '^(?:https?://)?[^/]*(/.*)')
                     THEN regexp_extract(value, '^(?:https?://)?[^/]*(/.*)', 1) ELSE value END AS landing_page_full
  FROM v
)
SELECT value, landing_page_full, split_part(landing_page_full, '?', 1) AS landing_page,
       CASE WHEN strpos(landing_page_full, '?') > 0 THEN split_part(landing_page_full, '?', 2) END AS landing_page_parameter
FROM f
