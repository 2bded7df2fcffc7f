SELECT supplier_id, (outcome = 'paid')::INT AS label
FROM {supplier_outcomes}
WHERE cohort = 'established' AND outcome IN ('paid', 'refused')
