-- Cleaned product names with first word and brand by ordered start-anchored rules.
WITH v AS (SELECT DISTINCT productName FROM traffic_hits WHERE productName IS NOT NULL),
s1 AS (SELECT lower(regexp_replace(productName, '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g')) AS c FROM v),
s2 AS (SELECT regexp_replace(replace(replace(replace(c, '-', ' '), '_', ' '), '&amp;', '&'), '\\u[0-9a-f]{4}', ' ', 'g') AS c FROM s1),
s3 AS (SELECT DISTINCT regexp_replace(regexp_replace(c, '[\s\pZ\x{85}\x0B]+', ' ', 'g'), '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') AS product_name FROM s2)
SELECT product_name, split_part(product_name, ' ', 1) AS first_word,
       CASE WHEN regexp_matches(product_name, '^(?:alderbrook)') THEN 'alderbrook'
            WHEN regexp_matches(product_name, '^(?:brindle)') THEN 'brindle'
            WHEN regexp_matches(product_name, '^(?:halden)') THEN 'halden'
            WHEN regexp_matches(product_name, '^(?:.*mossvale)') THEN 'mossvale'
            WHEN regexp_matches(product_name, '^(?:.*ostrany)') THEN 'ostrany'
            ELSE 'other' END AS brand
FROM s3
