-- Ad groups with their campaign.
WITH s AS (
  SELECT customer_id, ad_group.id AS ad_group_id, campaign.id AS campaign_id, ad_group.name AS ad_group_name FROM ad_rows WHERE resource = 'ad_group'
)
SELECT customer_id, ad_group_id, arg_min(campaign_id, (campaign_id, ad_group_name)) AS campaign_id, arg_min(ad_group_name, (campaign_id, ad_group_name)) AS ad_group_name
FROM s GROUP BY customer_id, ad_group_id
