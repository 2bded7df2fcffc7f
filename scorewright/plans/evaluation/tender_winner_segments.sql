SELECT segment, count(DISTINCT supplier_id) AS bidders, count(DISTINCT supplier_id) FILTER (iswin = 1) AS winners
FROM (SELECT segment FROM {all_segments} UNION ALL SELECT 'not_found')
LEFT JOIN (
    SELECT supplier_id, iswin, coalesce(segment, 'not_found') AS segment
    FROM bid_tenders
    LEFT JOIN {supplier_evaluation_job} USING (supplier_id)
    WHERE tendertime > TIMESTAMP '2019-01-01'
) USING (segment)
GROUP BY segment
