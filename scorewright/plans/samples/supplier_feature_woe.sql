WITH cells AS (
    SELECT predictor, value, label AS target
    FROM (FROM {sample_build_job} WHERE dataset = 'train_established')
    UNPIVOT (value FOR predictor IN (COLUMNS(* EXCLUDE (supplier_id, dataset, name, label, province))))
)
SELECT predictor AS feature, * EXCLUDE (predictor), sum(iv) OVER (PARTITION BY predictor) AS feature_iv
FROM {best_bins_of_cells}
