WITH categories AS (
    SELECT predictor, category, count(*) AS borrowers, sum(target) AS defaults,
           20 * count(*) >= sum(count(*)) OVER (PARTITION BY predictor) AS frequent
    FROM {complete_borrowers} UNPIVOT (category FOR predictor IN (housing, occupation))
    GROUP BY predictor, category
),
numbered AS (
    SELECT *, frequent::INT * row_number() OVER (PARTITION BY predictor, frequent ORDER BY category)::INT AS bin_no
    FROM categories
),
binned AS (
    SELECT predictor, category, bin_no, borrowers,
           sum(defaults) OVER (PARTITION BY predictor, bin_no)::BIGINT AS positives,
           sum(borrowers - defaults) OVER (PARTITION BY predictor, bin_no)::BIGINT AS negatives,
           greatest(positives, 0.5)::DOUBLE / sum(defaults) OVER (PARTITION BY predictor) AS p,
           greatest(negatives, 0.5)::DOUBLE / sum(borrowers - defaults) OVER (PARTITION BY predictor) AS q
    FROM numbered
)
SELECT * EXCLUDE (p, q), ln(p / q) AS woe, (p - q) * ln(p / q) AS iv
FROM binned
