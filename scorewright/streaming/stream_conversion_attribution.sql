SELECT *, NOT coalesce(credited_campaign < campaign, false) AS fresh
FROM (
    SELECT *,
           (SELECT min(l.campaign) FROM campaign_leads l
            WHERE l.name = c.name AND l.campaign BETWEEN c.campaign - 2 AND c.campaign) AS credited_campaign
    FROM (
        SELECT campaign, name, min(opened_at) AS opened_at, count(*) AS reports
        FROM campaign_conversions
        WHERE name IS NOT NULL
        GROUP BY campaign, name
    ) c
)
