SELECT campaign, name, supplier_id, cohort,
       NOT EXISTS (FROM campaign_leads l WHERE l.name = c.name AND l.campaign IN (c.campaign - 1, c.campaign - 2))
           AS is_fresh,
       EXISTS (FROM campaign_leads l WHERE l.name = c.name AND l.campaign = c.campaign) AS on_own_list,
       EXISTS (FROM campaign_leads l WHERE l.name = c.name AND l.campaign = c.campaign - 1) AS on_previous_list
FROM (SELECT DISTINCT campaign, name FROM campaign_conversions WHERE name IS NOT NULL) c
LEFT JOIN {known_suppliers} USING (name)
