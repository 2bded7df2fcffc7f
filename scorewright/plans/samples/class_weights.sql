SELECT supplier_id, label,
       count(*) OVER (PARTITION BY label) AS class_rows,
       CASE WHEN label = 1 THEN sum(1 - label) OVER () / class_rows ELSE 1 END::DOUBLE AS tree_weight,
       count(*) OVER () / (2 * class_rows) AS balanced_weight
FROM {established_samples}
