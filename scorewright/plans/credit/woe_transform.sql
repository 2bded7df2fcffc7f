WITH evidence AS (
    SELECT row_id, predictor, woe
    FROM (
        FROM credit_borrowers
        UNPIVOT (value FOR predictor IN (COLUMNS(* EXCLUDE (row_id, target, housing, occupation))))
    )
    JOIN {woe_numeric_bins} USING (predictor)
    WHERE coalesce(value > lower_bound, true) AND coalesce(value <= upper_bound, true)
    UNION ALL
    SELECT row_id, predictor, woe
    FROM (FROM credit_borrowers UNPIVOT (category FOR predictor IN (housing, occupation)))
    JOIN {woe_categorical_bins} USING (predictor, category)
)
SELECT row_id, target,
       coalesce(max(woe) FILTER (predictor = 'utilization'), 0) AS utilization,
       coalesce(max(woe) FILTER (predictor = 'age'), 0) AS age,
       coalesce(max(woe) FILTER (predictor = 'late_payments'), 0) AS late_payments,
       coalesce(max(woe) FILTER (predictor = 'debt_ratio'), 0) AS debt_ratio,
       coalesce(max(woe) FILTER (predictor = 'monthly_income'), 0) AS monthly_income,
       coalesce(max(woe) FILTER (predictor = 'open_lines'), 0) AS open_lines,
       coalesce(max(woe) FILTER (predictor = 'dependents'), 0) AS dependents,
       coalesce(max(woe) FILTER (predictor = 'guarantees'), 0) AS guarantees,
       coalesce(max(woe) FILTER (predictor = 'housing'), 0) AS housing,
       coalesce(max(woe) FILTER (predictor = 'occupation'), 0) AS occupation
FROM credit_borrowers
LEFT JOIN evidence USING (row_id)
GROUP BY row_id, target
