WITH cells AS (
    FROM {complete_borrowers}
    UNPIVOT (value FOR predictor IN (
        utilization, age, late_payments, debt_ratio, monthly_income, open_lines, dependents, guarantees))
)
FROM {best_bins_of_cells}
