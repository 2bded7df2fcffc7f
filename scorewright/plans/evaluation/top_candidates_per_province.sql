SELECT supplier_id, name, province, score,
       row_number() OVER (PARTITION BY province ORDER BY score DESC, supplier_id)::INT AS province_rank
FROM {composite_score}
JOIN {supplier_outcomes} USING (supplier_id)
JOIN supplier_registry ON id = supplier_id
WHERE outcome = 'candidate' AND score IS NOT NULL
QUALIFY province_rank <= 100
