-- Distinct hits numbered from zero in hit_id order.
WITH h AS (SELECT DISTINCT hit_id, site_id FROM traffic_hits)
SELECT row_number() OVER (ORDER BY hit_id) - 1 AS row_id, hit_id, site_id FROM h
