-- The ten landing pages with the highest item revenue per site.
WITH h AS (SELECT DISTINCT hit_id, site_id, split_part(landingPagePlusQueryString, '?', 1) AS lp_cut, itemRevenue FROM traffic_hits),
p AS (
  SELECT site_id, CASE WHEN regexp_matches(lp_cut, '^(?:https?://)?[^/]*(/.*)')
                       THEN regexp_extract(lp_cut, '^(?:https?://)?[^/]*(/.*)', 1) ELSE lp_cut END AS landing_page,
         sum(coalesce(itemRevenue, 0)) AS item_revenue
  FROM h GROUP BY ALL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY item_revenue DESC, landing_page ASC NULLS LAST) AS rank FROM p
)
SELECT site_id, CAST(rank AS INTEGER) AS rank, landing_page, item_revenue FROM r WHERE rank <= 10
