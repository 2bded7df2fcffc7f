SELECT segment, count(supplier_id) AS suppliers,
       count(*) FILTER (outcome = 'paid') AS paid,
       count(*) FILTER (outcome = 'refused') AS refused,
       paid / nullif(paid + refused, 0) AS purchase_rate
FROM {all_segments}
LEFT JOIN {supplier_evaluation_job} USING (segment)
LEFT JOIN {supplier_outcomes} USING (supplier_id)
GROUP BY segment
