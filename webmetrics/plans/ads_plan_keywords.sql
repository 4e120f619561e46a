-- Keywords of keyword plans.
WITH s AS (
  SELECT customer_id, keyword_plan_ad_group_keyword.id AS keyword_id, keyword_plan.id AS keyword_plan_id, keyword_plan_ad_group_keyword.resource_name AS keyword_resource_name, keyword_plan_ad_group_keyword.text AS keyword_text FROM ad_rows WHERE resource = 'keyword_plan_ad_group_keyword'
)
SELECT customer_id, keyword_id, arg_min(keyword_plan_id, (keyword_plan_id, keyword_resource_name, keyword_text)) AS keyword_plan_id, arg_min(keyword_resource_name, (keyword_plan_id, keyword_resource_name, keyword_text)) AS keyword_resource_name, arg_min(keyword_text, (keyword_plan_id, keyword_resource_name, keyword_text)) AS keyword_text
FROM s GROUP BY customer_id, keyword_id
