-- Hits whose trimmed source and medium are exactly google and organic.
SELECT DISTINCT hit_id, site_id, dateHourMinute AS date_hour_minute,
       landingPagePlusQueryString AS landing_page_plus_query_string, sessions, itemRevenue AS item_revenue
FROM traffic_hits
WHERE regexp_replace(split_part(sessionSourceMedium, '/', 1), '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') = 'google'
  AND strpos(sessionSourceMedium, '/') > 0
  AND regexp_replace(split_part(sessionSourceMedium, '/', 2), '^[\s\pZ\x{85}\x0B]+|[\s\pZ\x{85}\x0B]+$', '', 'g') = 'organic'
