SELECT *, row_number() OVER (PARTITION BY campaign ORDER BY probability DESC, lead_id) AS lead_rank
FROM campaign_leads
WHERE probability > 0.5
