SELECT campaign, band, count(lead_id) AS leads, count(*) FILTER (label = 1) AS converted
FROM (
    SELECT campaign, unnest(['likely', 'second_chance', 'unlikely', 'unscored']) AS band
    FROM (SELECT DISTINCT campaign FROM campaign_leads)
)
LEFT JOIN (
    SELECT *,
           CASE WHEN probability >= 0.5 THEN 'likely'
                WHEN probability >= 0.4 THEN 'second_chance'
                WHEN probability < 0.4 THEN 'unlikely'
                ELSE 'unscored' END AS band
    FROM {labelled_leads}
) USING (campaign, band)
GROUP BY campaign, band
