-- Daily per-site counts of flagged hits.
WITH h AS (
  SELECT DISTINCT hit_id, site_id, dateHourMinute, sessionSourceMedium AS ssm, userType, shoppingStage, searchUsed, itemQuantity
  FROM traffic_hits WHERE regexp_full_match(dateHourMinute, '[0-9]{12}')
), p AS (
  SELECT *, CAST(try_strptime(substr(dateHourMinute, 1, 8), '%Y%m%d') AS DATE) AS record_date,
         regexp_replace(split_part(ssm, '/', 1), '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') AS source,
         CASE WHEN strpos(ssm, '/') > 0
              THEN regexp_replace(split_part(ssm, '/', 2), '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') END AS medium
  FROM h
)
SELECT site_id, record_date, count(*) AS hits,
       sum(CASE WHEN source = 'google' AND medium = 'organic' THEN 1 ELSE 0 END) AS google_organic,
       sum(CASE WHEN userType = 'New Visitor' THEN 1 ELSE 0 END) AS new_users,
       sum(CASE WHEN shoppingStage = 'ALL_VISITS' THEN 1 ELSE 0 END) AS shopping_stage_all,
       sum(CASE WHEN searchUsed = 'Visits With Site Search' THEN 1 ELSE 0 END) AS site_search,
       sum(CASE WHEN itemQuantity > 0 THEN 1 ELSE 0 END) AS with_item
FROM p WHERE record_date IS NOT NULL
GROUP BY ALL
