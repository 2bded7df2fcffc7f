SELECT campaign,
       count(*) FILTER (later = 0) AS converters,
       count(*) FILTER (later = 0 AND is_fresh) AS fresh,
       count(*) FILTER (later = 0 AND is_fresh AND cohort IS NULL) AS unfound,
       count(*) FILTER (later = 0 AND is_fresh AND cohort = 'new') AS found_new,
       count(*) FILTER (later = 0 AND is_fresh AND cohort = 'established') AS found_established,
       count(*) FILTER (later = 0 AND is_fresh AND on_own_list AND cohort = 'new') AS hits_new,
       count(*) FILTER (later = 0 AND is_fresh AND on_own_list AND cohort = 'established') AS hits_established,
       count(*) FILTER (later = 1 AND on_previous_list AND cohort = 'new') AS next_hits_new,
       count(*) FILTER (later = 1 AND on_previous_list AND cohort = 'established') AS next_hits_established
FROM (
    SELECT c.campaign, p.campaign - c.campaign AS later, p.* EXCLUDE (campaign)
    FROM (SELECT campaign FROM campaign_leads UNION SELECT campaign FROM campaign_conversions) c
    LEFT JOIN {purchases} p ON p.campaign BETWEEN c.campaign AND c.campaign::BIGINT + 1
)
GROUP BY campaign
