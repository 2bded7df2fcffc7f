SELECT supplier_id, score, years, activeness, coalesce(e.segment, 'not_found') AS segment,
       count(*) OVER (PARTITION BY e.segment) AS segment_size
FROM (SELECT DISTINCT unnest([id_1, id_2, id_3, id_4]) AS supplier_id FROM member_id_sheet)
LEFT JOIN {supplier_evaluation_job} e USING (supplier_id)
WHERE supplier_id IS NOT NULL
