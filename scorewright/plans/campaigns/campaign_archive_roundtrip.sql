SELECT lead_id, campaign, nullif(name, '') AS name, nullif(province, '') AS province, probability
FROM campaign_leads
