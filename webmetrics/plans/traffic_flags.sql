-- One row per hit with channel parts and the five boolean hit flags (null inputs give false).
WITH h AS (
  SELECT DISTINCT hit_id, sessionSourceMedium AS ssm, userType, shoppingStage, searchUsed, itemQuantity FROM traffic_hits
), p AS (
  SELECT *, regexp_replace(split_part(ssm, '/', 1), '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') AS source,
         CASE WHEN strpos(ssm, '/') > 0
              THEN regexp_replace(split_part(ssm, '/', 2), '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') END AS medium
  FROM h
)
SELECT hit_id, source, medium,
       coalesce(source = 'google' AND medium = 'organic', false) AS is_google_organic,
       coalesce(userType = 'New Visitor', false) AS is_new_user,
       coalesce(shoppingStage = 'ALL_VISITS', false) AS shopping_stage_all,
       coalesce(searchUsed = 'Visits With Site Search', false) AS has_site_search,
       coalesce(itemQuantity > 0, false) AS has_item
FROM p
