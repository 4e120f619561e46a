-- Traffic report over distinct hits: sums and distinct visitors by day, landing page, channel and country.
WITH h AS (
  SELECT DISTINCT hit_id, site_id, dateHourMinute, landingPagePlusQueryString AS lpq, sessionSourceMedium AS ssm,
         countryId, clientId, itemRevenue, itemQuantity, sessions, transactions
  FROM traffic_hits
  WHERE regexp_full_match(dateHourMinute, '[0-9]{12}')
), cc AS (
  SELECT alpha_2, min(alpha_3) AS alpha_3 FROM country_codes GROUP BY alpha_2
), d AS (
  SELECT h.*, CAST(try_strptime(substr(dateHourMinute, 1, 8), '%Y%m%d') AS DATE) AS record_date,
         split_part(lpq, '?', 1) AS lp_cut,
         regexp_replace(split_part(ssm, '/', 1), '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') AS source,
         CASE WHEN strpos(ssm, '/') > 0
              THEN regexp_replace(split_part(ssm, '/', 2), '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') END AS medium,
         coalesce(cc.alpha_3, 'ZZZ') AS country_iso_code
  FROM h LEFT JOIN cc ON h.countryId = cc.alpha_2
)
SELECT site_id, record_date,
       CASE WHEN regexp_matches(lp_cut, '^(?:https?://)?[^/]*(/.*)')
            THEN regexp_extract(lp_cut, '^(?:https?://)?[^/]*(/.*)', 1) ELSE lp_cut END AS landing_page,
       source, medium, country_iso_code,
       sum(coalesce(itemRevenue, 0)) AS item_revenue,
       sum(coalesce(itemQuantity, 0)) AS item_quantity,
       sum(coalesce(sessions, 0)) AS sessions,
       sum(coalesce(transactions, 0)) AS transactions,
       count(DISTINCT clientId) AS users
FROM d
WHERE record_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
GROUP BY ALL
