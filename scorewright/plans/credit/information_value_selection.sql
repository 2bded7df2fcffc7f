SELECT *, iv > 0.001 AS kept, row_number() OVER (ORDER BY round(iv, 9) DESC, predictor)::INT AS iv_rank
FROM (
    SELECT predictor, count(*)::INT AS bins, sum(iv) AS iv
    FROM (
        SELECT predictor, bin_no, iv FROM {woe_numeric_bins}
        UNION
        SELECT predictor, bin_no, iv FROM {woe_categorical_bins}
    )
    GROUP BY predictor
)
