-- First and second path sections of each distinct analytics landing page.
WITH v AS (SELECT DISTINCT landingPagePlusQueryString AS value FROM traffic_hits WHERE landingPagePlusQueryString IS NOT NULL),
f AS (
  SELECT CASE WHEN regexp_matches(value, '^(?:https?://)?[^/]*(/.*)')
              THEN regexp_extract(value, '^(?:https?://)?[^/]*(/.*)', 1) ELSE value END AS full_page
  FROM v
),
lp AS (SELECT DISTINCT split_part(full_page, '?', 1) AS landing_page FROM f)
SELECT landing_page, split_part(landing_page, '/', 2) AS lp_sub1, split_part(landing_page, '/', 3) AS lp_sub2 FROM lp
