SELECT supplier_id,
       CASE WHEN outcome = 'candidate' THEN 'candidate'
            WHEN years < 0.25 THEN 'train_new'
            ELSE 'train_established' END AS dataset,
       name,
       CASE outcome WHEN 'paid' THEN 1 WHEN 'refused' THEN 0 END AS label,
       f.* EXCLUDE (supplier_id, name)
FROM {supplier_feature_table} f
JOIN {supplier_outcomes} USING (supplier_id)
WHERE outcome IN ('paid', 'refused', 'candidate')
