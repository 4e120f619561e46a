-- Distinct source / medium values split into trimmed parts.
WITH v AS (SELECT DISTINCT sessionSourceMedium AS value FROM traffic_hits)
SELECT value,
       regexp_replace(split_part(value, '/', 1), '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') AS source,
       CASE WHEN strpos(value, '/') > 0
            THEN regexp_replace(split_part(value, '/', 2), '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') END AS medium
FROM v
