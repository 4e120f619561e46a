-- Monthly sessions, transactions, revenue, visitors and conversion rate by device and channel over distinct hits.
WITH h AS (
  SELECT DISTINCT hit_id, dateHourMinute, deviceCategory, sessionSourceMedium AS ssm, sessions, transactions, itemRevenue, clientId
  FROM traffic_hits WHERE regexp_full_match(dateHourMinute, '[0-9]{12}')
), d AS (
  SELECT *, CAST(try_strptime(substr(dateHourMinute, 1, 8), '%Y%m%d') AS DATE) AS day,
         regexp_replace(split_part(ssm, '/', 1), '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') AS source,
         CASE WHEN strpos(ssm, '/') > 0
              THEN regexp_replace(split_part(ssm, '/', 2), '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') END AS medium
  FROM h
), g AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month, deviceCategory AS device, source, medium,
         sum(coalesce(sessions, 0)) AS sessions, sum(coalesce(transactions, 0)) AS transactions,
         sum(coalesce(itemRevenue, 0)) AS item_revenue, count(DISTINCT clientId) AS users
  FROM d WHERE day BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' GROUP BY ALL
)
SELECT month, device, source, medium, sessions, transactions, item_revenue, users,
       CASE WHEN sessions <> 0 THEN transactions / sessions END AS conversion_rate,
       coalesce(source = 'google' AND medium = 'organic', false) AS is_google_organic
FROM g
