SELECT name, campaign AS first_campaign, lead_id, province, probability,
       max(campaign) OVER (PARTITION BY name) AS last_campaign,
       count(DISTINCT campaign) OVER (PARTITION BY name) AS campaigns_listed
FROM campaign_leads
WHERE name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name ORDER BY campaign, lead_id) = 1
