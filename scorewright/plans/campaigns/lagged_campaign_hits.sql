SELECT list_campaign, buy_campaign, buy_campaign - list_campaign AS campaigns_later,
       count(l.name) AS listed,
       count(c.name) FILTER (cohort = 'new') AS hits_new,
       count(c.name) FILTER (cohort = 'established') AS hits_established
FROM (SELECT DISTINCT campaign AS list_campaign FROM campaign_leads)
JOIN (SELECT DISTINCT campaign AS buy_campaign FROM campaign_conversions) ON buy_campaign >= list_campaign
LEFT JOIN (SELECT DISTINCT campaign, name, cohort FROM campaign_leads JOIN {known_suppliers} USING (name)) l
    ON l.campaign = list_campaign
LEFT JOIN (SELECT DISTINCT campaign, name FROM campaign_conversions) c
    ON c.campaign = buy_campaign AND c.name = l.name
GROUP BY list_campaign, buy_campaign
