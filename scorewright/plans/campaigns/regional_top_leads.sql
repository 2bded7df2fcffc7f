SELECT *, row_number() OVER (PARTITION BY campaign, sheet ORDER BY probability DESC, lead_id)::INT AS sheet_rank
FROM (
    SELECT *,
           CASE WHEN province IN ('上海市', '江苏省', '浙江省', '安徽省') THEN 'delta' ELSE 'other' END AS region,
           CASE WHEN row_number() OVER (PARTITION BY campaign ORDER BY probability DESC, lead_id) <= 50 THEN 'top'
                ELSE region END AS sheet
    FROM campaign_leads l
    WHERE probability >= 0.5
      AND NOT EXISTS (FROM name_lists n WHERE n.name = l.name AND list_name IN ('paid', 'refused'))
)
QUALIFY sheet_rank <= 100
