SELECT *, (EXISTS (FROM campaign_conversions c WHERE c.campaign = l.campaign AND c.name = l.name))::INT AS label
FROM campaign_leads l
