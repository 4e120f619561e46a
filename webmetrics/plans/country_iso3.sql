-- Distinct country ids with their exact-match alpha-3 code, ZZZ otherwise.
WITH v AS (SELECT DISTINCT countryId AS value FROM traffic_hits),
cc AS (SELECT alpha_2, min(alpha_3) AS alpha_3 FROM country_codes GROUP BY alpha_2)
SELECT value, coalesce(cc.alpha_3, 'ZZZ') AS country_iso_code FROM v LEFT JOIN cc ON v.value = cc.alpha_2
