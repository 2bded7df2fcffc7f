SELECT segment, count(supplier_id) AS suppliers,
       count(supplier_id) / nullif(sum(count(supplier_id)) OVER (), 0) AS share,
       avg(score) AS mean_score, avg(activeness) AS mean_activeness
FROM {all_segments}
LEFT JOIN {supplier_evaluation_job} USING (segment)
GROUP BY segment
