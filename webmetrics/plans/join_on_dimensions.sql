-- New-visitor and returning-visitor sessions per page, outer-joined with null keys matching.
WITH h AS (SELECT DISTINCT hit_id, site_id, userType, landingPagePlusQueryString AS v, sessions FROM traffic_hits),
k AS (SELECT site_id, userType, split_part(v, '?', 1) AS landing_page,
             CASE WHEN strpos(v, '?') > 0 THEN split_part(v, '?', 2) END AS landing_page_parameter, sessions FROM h),
n AS (SELECT site_id, landing_page, landing_page_parameter, sum(coalesce(sessions, 0)) AS s FROM k WHERE userType = 'New Visitor' GROUP BY ALL),
r AS (SELECT site_id, landing_page, landing_page_parameter, sum(coalesce(sessions, 0)) AS s FROM k WHERE userType = 'Returning Visitor' GROUP BY ALL)
SELECT coalesce(n.site_id, r.site_id) AS site_id, coalesce(n.landing_page, r.landing_page) AS landing_page,
       coalesce(n.landing_page_parameter, r.landing_page_parameter) AS landing_page_parameter,
       n.s AS sessions_x, r.s AS sessions_y
FROM n FULL OUTER JOIN r
  ON n.site_id IS NOT DISTINCT FROM r.site_id AND n.landing_page IS NOT DISTINCT FROM r.landing_page
 AND n.landing_page_parameter IS NOT DISTINCT FROM r.landing_page_parameter
