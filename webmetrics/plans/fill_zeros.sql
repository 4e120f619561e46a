-- Distinct hits with snake-case names; null numeric measures become 0, text nulls stay.
SELECT DISTINCT hit_id, site_id, dateHourMinute AS date_hour_minute,
       landingPagePlusQueryString AS landing_page_plus_query_string,
       sessionSourceMedium AS session_source_medium, countryId AS country_id, deviceCategory AS device_category,
       userType AS user_type, productName AS product_name, clientId AS client_id,
       coalesce(sessions, 0) AS sessions, coalesce(transactions, 0) AS transactions,
       coalesce(goal1Completions, 0) AS goal1_completions, coalesce(itemQuantity, 0) AS item_quantity,
       coalesce(itemRevenue, 0) AS item_revenue
FROM traffic_hits
