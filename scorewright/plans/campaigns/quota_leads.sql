SELECT *, row_number() OVER (PARTITION BY campaign ORDER BY cohort = 'new', probability DESC, lead_id)::INT AS lead_rank
FROM (
    SELECT l.*, supplier_id, cohort
    FROM campaign_leads l
    JOIN {known_suppliers} k ON k.name = l.name
    WHERE probability > 0.5
    QUALIFY row_number() OVER (PARTITION BY campaign, cohort ORDER BY probability DESC, lead_id)
        <= CASE cohort WHEN 'new' THEN 30 ELSE 220 END
)
