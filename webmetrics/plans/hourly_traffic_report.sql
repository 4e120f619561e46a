-- Traffic by hour, channel, visitor type, shopping stage and site search, with all flags.
WITH h AS (
  SELECT DISTINCT t.hit_id, site_id, try_strptime(dateHourMinute, '%Y%m%d%H%M') AS hit_time, source, medium, userType, shoppingStage, searchUsed,
         is_google_organic, is_new_user, shopping_stage_all, has_site_search, itemRevenue, t.itemQuantity, sessions, transactions, clientId
  FROM traffic_hits t JOIN {traffic_flags} f ON f.hit_id = t.hit_id WHERE regexp_full_match(dateHourMinute, '[0-9]{12}')
)
SELECT site_id, CAST(hit_time AS DATE) AS record_date, strftime(hit_time, '%H:00:00') AS record_time, source, medium, is_google_organic, userType AS user_type,
       is_new_user, shoppingStage AS shopping_stage, shopping_stage_all, searchUsed AS search_used, has_site_search,
       sum(coalesce(itemRevenue, 0)) AS item_revenue, sum(coalesce(itemQuantity, 0)) AS item_quantity, sum(coalesce(itemQuantity, 0)) > 0 AS has_item,
       sum(coalesce(sessions, 0)) AS sessions, sum(coalesce(transactions, 0)) AS transactions, count(DISTINCT clientId) AS users
FROM h WHERE CAST(hit_time AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
GROUP BY ALL
