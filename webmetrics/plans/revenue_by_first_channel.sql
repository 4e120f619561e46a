-- All that visitors bring, credited to the channel of their first hit.
WITH h AS (
  SELECT DISTINCT t.hit_id, site_id, clientId, dateHourMinute, source, medium, coalesce(sessions, 0) AS sessions,
         coalesce(transactions, 0) AS transactions, coalesce(itemRevenue, 0) AS revenue
  FROM traffic_hits t JOIN {traffic_flags} f ON f.hit_id = t.hit_id
  WHERE clientId IS NOT NULL AND regexp_full_match(dateHourMinute, '[0-9]{12}') AND try_strptime(dateHourMinute, '%Y%m%d%H%M') IS NOT NULL
), f AS (
  SELECT *, first_value(source) OVER v AS first_source, first_value(medium) OVER v AS first_medium
  FROM h WINDOW v AS (PARTITION BY site_id, clientId ORDER BY dateHourMinute, hit_id)
)
SELECT site_id, first_source AS first_user_source, first_medium AS first_user_medium, count(DISTINCT clientId) AS visitors, sum(sessions) AS sessions,
       sum(transactions) AS transactions, sum(revenue) AS item_revenue,
       sum(CASE WHEN source IS NOT DISTINCT FROM first_source AND medium IS NOT DISTINCT FROM first_medium THEN revenue ELSE 0 END) AS same_channel_revenue
FROM f GROUP BY ALL
