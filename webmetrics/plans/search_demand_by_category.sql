-- Search demand by category of the query in three labelling modes.
WITH f AS (SELECT site_id, lower(query) AS q, clicks, impressions FROM {upsert_search_daily} WHERE query IS NOT NULL), m AS (
  SELECT *, CASE WHEN regexp_matches(q, '^(?:.*(rucksack|sleeping bag))') THEN 1 WHEN regexp_matches(q, '^(?:.*(tent|tarp|hammock))') THEN 2
                 WHEN regexp_matches(q, '^(?:.*(lantern|headlamp))') THEN 3 WHEN regexp_matches(q, '^(?:.*(jacket|poncho|gaiter))') THEN 4
                 WHEN regexp_matches(q, '^(?:.*(shoe|boot|sock))') THEN 5 WHEN regexp_matches(q, '^(?:.*(knife|kettle|stove|cast iron))') THEN 6 END AS r
  FROM f
), l AS (
  SELECT *, CASE WHEN r <= 3 THEN 'outdoor' WHEN r <= 5 THEN 'apparel' WHEN r = 6 THEN 'kitchen' ELSE 'other' END AS c,
         coalesce(['bags', 'shelter', 'lighting', 'outerwear', 'footwear', 'cookware'][r], 'other') AS s
  FROM m
), u AS (
  SELECT site_id, 'first word' AS category_function, split_part(q, ' ', 1) AS category, '' AS subcategory, q, clicks, impressions FROM l
  UNION ALL SELECT site_id, 'regex', c, s, q, clicks, impressions FROM l
  UNION ALL SELECT site_id, 'separate_regex', c, s, q, clicks, impressions FROM l
)
SELECT site_id, category_function, category, subcategory, count(DISTINCT q) AS queries, sum(clicks) AS clicks, sum(impressions) AS impressions
FROM u GROUP BY ALL
