SELECT name, supplier_id, latest_start, cohort
FROM {approved_suppliers}
JOIN {supplier_tenure} USING (supplier_id)
WHERE name IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY name) = 1
