-- Geo targets of type Country with their alpha-3 code.
WITH geo AS (
  SELECT g.name, c.alpha_3 AS iso_country_code, g.criteria_id AS location_id
  FROM geo_targets g LEFT JOIN (SELECT alpha_2, min(alpha_3) AS alpha_3 FROM country_codes GROUP BY 1) c ON g.country_code = c.alpha_2
  WHERE g.target_type = 'Country'
)
SELECT * FROM geo
