SELECT cohort, outcome, count(supplier_id) AS suppliers
FROM (
    SELECT cohort, unnest(['paid', 'refused', 'strategic', 'other', 'candidate']) AS outcome
    FROM (VALUES ('new'), ('established')) cohorts (cohort)
)
LEFT JOIN {supplier_outcomes} USING (cohort, outcome)
GROUP BY cohort, outcome
