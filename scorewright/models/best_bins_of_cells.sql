-- Reads cells(predictor, value, target), which the including statement defines.
WITH RECURSIVE placed AS (
    SELECT predictor, value,
           row_number() OVER ascending AS place,
           sum(target) OVER ascending::DOUBLE AS pos,
           sum(1 - target) OVER ascending::DOUBLE AS neg,
           sum(target) OVER (PARTITION BY predictor)::DOUBLE AS all_pos,
           sum(1 - target) OVER (PARTITION BY predictor)::DOUBLE AS all_neg
    FROM cells
    WINDOW ascending AS (PARTITION BY predictor ORDER BY value)
),
cuts AS (
    SELECT DISTINCT predictor, value, pos, neg
    FROM placed
    WHERE place IN (SELECT (n * unnest(range(1, 100)) + 99) // 100 FROM (SELECT max(place) AS n FROM placed))
),
ranges (predictor, all_pos, all_neg, low, low_pos, low_neg, high, high_pos, high_neg, woe, iv) AS (
    SELECT DISTINCT predictor, all_pos, all_neg, NULL::DOUBLE, 0e0, 0e0, NULL::DOUBLE, all_pos, all_neg, 0e0, 0e0
    FROM placed
    WHERE all_pos > 0 AND all_neg > 0
    UNION ALL
    SELECT predictor, all_pos, all_neg,
           unnest([low, value]), unnest([low_pos, pos]), unnest([low_neg, neg]),
           unnest([value, high]), unnest([pos, high_pos]), unnest([neg, high_neg]),
           unnest([ln(p1 / q1), ln(p2 / q2)]), unnest([iv1, iv2])
    FROM (
        SELECT *,
               greatest(pos - low_pos, 0.5) / all_pos AS p1, greatest(neg - low_neg, 0.5) / all_neg AS q1,
               greatest(high_pos - pos, 0.5) / all_pos AS p2, greatest(high_neg - neg, 0.5) / all_neg AS q2,
               (p1 - q1) * ln(p1 / q1) AS iv1, (p2 - q2) * ln(p2 / q2) AS iv2
        FROM ranges
        JOIN cuts USING (predictor)
        WHERE 20 * least(pos + neg - low_pos - low_neg, high_pos + high_neg - pos - neg) >= all_pos + all_neg
        QUALIFY row_number() OVER (PARTITION BY predictor, low ORDER BY iv1 + iv2 DESC, value) = 1
    )
    WHERE iv1 + iv2 > 1.05 * iv
)
SELECT predictor, row_number() OVER (PARTITION BY predictor ORDER BY low NULLS FIRST)::INT AS bin_no,
       low AS lower_bound, high AS upper_bound,
       (high_pos - low_pos)::BIGINT AS positives, (high_neg - low_neg)::BIGINT AS negatives, woe, iv
FROM (FROM ranges QUALIFY row_number() OVER (PARTITION BY predictor, low ORDER BY high NULLS LAST) = 1)
