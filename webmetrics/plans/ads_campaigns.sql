-- Campaigns per customer.
WITH s AS (
  SELECT customer_id, campaign.id AS id, campaign.name AS name FROM ad_rows WHERE resource = 'campaign'
)
SELECT customer_id, id, arg_min(name, (name)) AS name
FROM s GROUP BY customer_id, id
