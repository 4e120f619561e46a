-- Keyword plans.
WITH s AS (
  SELECT customer_id, keyword_plan.id AS keyword_plan_id, keyword_plan.name AS keyword_plan_name, keyword_plan.resource_name AS resource_name FROM ad_rows WHERE resource = 'keyword_plan'
)
SELECT customer_id, keyword_plan_id, arg_min(keyword_plan_name, (keyword_plan_name, resource_name)) AS keyword_plan_name, arg_min(resource_name, (keyword_plan_name, resource_name)) AS resource_name
FROM s GROUP BY customer_id, keyword_plan_id
