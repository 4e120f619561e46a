-- Distinct inspected URLs split into path, parameter and host-less form.
WITH v AS (SELECT DISTINCT url FROM inspection_pages), c AS (SELECT url, split_part(url, '?', 1) AS url_cut FROM v)
SELECT url, CASE WHEN regexp_matches(url_cut, '^(?:https?://)?[^/]*(/.*)') THEN regexp_extract(url_cut, '^(?:https?://)?[^/]*(/.*)', 1) ELSE url_cut END AS path, CASE WHEN strpos(url, '?') > 0 THEN split_part(url, '?', 2) END AS parameter,
       CASE WHEN regexp_matches(url, '^(?:https?://)?[^/]*(/.*)') THEN regexp_extract(url, '^(?:https?://)?[^/]*(/.*)', 1) ELSE url END AS nodomain
FROM c
