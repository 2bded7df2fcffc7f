SELECT campaign, name, supplier_id, cohort, on_own_list
FROM {purchases}
WHERE is_fresh
