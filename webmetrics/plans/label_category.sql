-- Cleaned product names with nested and separate category rules.
WITH v AS (SELECT DISTINCT productName FROM traffic_hits WHERE productName IS NOT NULL),
s1 AS (SELECT lower(regexp_replace(productName, '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g')) AS c FROM v),
s2 AS (SELECT regexp_replace(replace(replace(replace(c, '-', ' '), '_', ' '), '&amp;', '&'), '\\u[0-9a-f]{4}', ' ', 'g') AS c FROM s1),
s3 AS (SELECT DISTINCT regexp_replace(regexp_replace(c, '[\s\pZ\x{85}\x0B]+', ' ', 'g'), '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') AS p FROM s2),
m AS (
  SELECT p,
    CASE WHEN regexp_matches(p, '^(?:.*(rucksack|sleeping bag))') THEN 1
         WHEN regexp_matches(p, '^(?:.*(tent|tarp|hammock))') THEN 2
         WHEN regexp_matches(p, '^(?:.*(lantern|headlamp))') THEN 3
         WHEN regexp_matches(p, '^(?:.*(jacket|poncho|gaiter))') THEN 4
         WHEN regexp_matches(p, '^(?:.*(shoe|boot|sock))') THEN 5
         WHEN regexp_matches(p, '^(?:.*(knife|kettle|stove|cast iron))') THEN 6 END AS r
  FROM s3
)
SELECT p AS product_name,
  CASE WHEN r IN (1, 2, 3) THEN 'outdoor' WHEN r IN (4, 5) THEN 'apparel' WHEN r = 6 THEN 'kitchen' ELSE 'other' END AS category,
  CASE r WHEN 1 THEN 'bags' WHEN 2 THEN 'shelter' WHEN 3 THEN 'lighting' WHEN 4 THEN 'outerwear'
         WHEN 5 THEN 'footwear' WHEN 6 THEN 'cookware' ELSE 'other' END AS subcategory,
  CASE WHEN r IN (1, 2, 3) THEN 'outdoor' WHEN r IN (4, 5) THEN 'apparel' WHEN r = 6 THEN 'kitchen' ELSE 'other' END AS separate_category,
  CASE r WHEN 1 THEN 'bags' WHEN 2 THEN 'shelter' WHEN 3 THEN 'lighting' WHEN 4 THEN 'outerwear'
         WHEN 5 THEN 'footwear' WHEN 6 THEN 'cookware' ELSE 'other' END AS separate_subcategory
FROM m
