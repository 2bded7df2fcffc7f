SELECT supplier_id, cohort,
       CASE WHEN name IN (SELECT name FROM name_lists WHERE list_name = 'paid') THEN 'paid'
            WHEN name IN (SELECT name FROM name_lists WHERE list_name = 'refused') THEN 'refused'
            WHEN name IN (SELECT name FROM supplier_registry WHERE is_mvp = 1) THEN 'strategic'
            WHEN name IN (SELECT name FROM name_lists WHERE list_name = 'other') THEN 'other'
            ELSE 'candidate' END AS outcome
FROM {approved_suppliers}
JOIN {supplier_tenure} USING (supplier_id)
