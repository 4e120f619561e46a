-- Item revenue, quantity and hits per site, month and product brand.
WITH h AS (SELECT DISTINCT hit_id, site_id, dateHourMinute, productName, itemRevenue, itemQuantity FROM traffic_hits
           WHERE regexp_full_match(dateHourMinute, '[0-9]{12}')),
s1 AS (SELECT *, lower(regexp_replace(productName, '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g')) AS c FROM h),
s2 AS (SELECT *, regexp_replace(replace(replace(replace(c, '-', ' '), '_', ' '), '&amp;', '&'), '\\u[0-9a-f]{4}', ' ', 'g') AS c2 FROM s1),
s3 AS (SELECT *, regexp_replace(regexp_replace(c2, '[\s\pZ\x{85}\x0B]+', ' ', 'g'), '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') AS p,
              CAST(try_strptime(substr(dateHourMinute, 1, 8), '%Y%m%d') AS DATE) AS day FROM s2)
SELECT site_id, CAST(date_trunc('month', day) AS DATE) AS month,
       CASE WHEN p IS NULL THEN NULL
            WHEN regexp_matches(p, '^(?:alderbrook)') THEN 'alderbrook'
            WHEN regexp_matches(p, '^(?:brindle)') THEN 'brindle'
            WHEN regexp_matches(p, '^(?:halden)') THEN 'halden'
            WHEN regexp_matches(p, '^(?:.*mossvale)') THEN 'mossvale'
            WHEN regexp_matches(p, '^(?:.*ostrany)') THEN 'ostrany'
            ELSE 'other' END AS brand,
       count(*) AS hits, sum(coalesce(itemRevenue, 0)) AS item_revenue, sum(coalesce(itemQuantity, 0)) AS item_quantity
FROM s3 WHERE day IS NOT NULL GROUP BY ALL
