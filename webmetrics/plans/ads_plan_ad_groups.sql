-- Keyword plan ad groups with plan and plan campaign.
WITH s AS (
  SELECT customer_id, keyword_plan_ad_group.id AS ad_group_id, keyword_plan.name AS keyword_plan_name, keyword_plan.id AS keyword_plan_id, keyword_plan_ad_group.name AS ad_group_name, keyword_plan_campaign.name AS campaign_name, keyword_plan_campaign.id AS campaign_id FROM ad_rows WHERE resource = 'keyword_plan_ad_group'
)
SELECT customer_id, ad_group_id, arg_min(keyword_plan_name, (keyword_plan_name, keyword_plan_id, ad_group_name, campaign_name, campaign_id)) AS keyword_plan_name, arg_min(keyword_plan_id, (keyword_plan_name, keyword_plan_id, ad_group_name, campaign_name, campaign_id)) AS keyword_plan_id, arg_min(ad_group_name, (keyword_plan_name, keyword_plan_id, ad_group_name, campaign_name, campaign_id)) AS ad_group_name, arg_min(campaign_name, (keyword_plan_name, keyword_plan_id, ad_group_name, campaign_name, campaign_id)) AS campaign_name, arg_min(campaign_id, (keyword_plan_name, keyword_plan_id, ad_group_name, campaign_name, campaign_id)) AS campaign_id
FROM s GROUP BY customer_id, ad_group_id
