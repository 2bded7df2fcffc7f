SELECT campaign, name,
       (SELECT count(*) FROM {approved_suppliers} a WHERE a.name = p.name) AS suppliers,
       CASE WHEN name IN (SELECT name FROM name_lists WHERE list_name = 'other') THEN 'excluded'
            WHEN name IN (SELECT name FROM name_lists WHERE list_name = 'refused') THEN 'refused'
            ELSE 'stale_data' END AS reason
FROM {purchases} p
WHERE is_fresh AND NOT on_own_list AND supplier_id IS NULL
