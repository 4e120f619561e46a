-- Raw product names with their cleaned form.
WITH v AS (SELECT DISTINCT productName AS product_name FROM traffic_hits WHERE productName IS NOT NULL),
s1 AS (SELECT product_name, lower(regexp_replace(product_name, '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g')) AS c FROM v),
s2 AS (SELECT product_name, regexp_replace(replace(replace(replace(c, '-', ' '), '_', ' '), '&amp;', '&'), '\\u[0-9a-f]{4}', ' ', 'g') AS c FROM s1),
s3 AS (SELECT product_name, regexp_replace(c, '[\s\pZ\x{85}\x0B]+', ' ', 'g') AS c FROM s2)
SELECT product_name, regexp_replace(c, '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') AS product_name_clean FROM s3
