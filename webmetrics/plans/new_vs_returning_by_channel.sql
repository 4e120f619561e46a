-- Sessions, transactions and visitors per site, channel and new-user flag.
WITH h AS (SELECT DISTINCT hit_id, site_id, sessionSourceMedium AS ssm, userType, sessions, transactions, clientId FROM traffic_hits)
SELECT site_id,
       regexp_replace(split_part(ssm, '/', 1), '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') AS source,
       CASE WHEN strpos(ssm, '/') > 0
            THEN regexp_replace(split_part(ssm, '/', 2), '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') END AS medium,
       coalesce(userType = 'New Visitor', false) AS is_new_user,
       sum(coalesce(sessions, 0)) AS sessions, sum(coalesce(transactions, 0)) AS transactions,
       count(DISTINCT clientId) AS users
FROM h GROUP BY ALL
