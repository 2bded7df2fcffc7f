SELECT supplier_id,
       CASE WHEN min(score) OVER () = max(score) OVER () THEN 0
            ELSE round(100 * (score - min(score) OVER ()) / (max(score) OVER () - min(score) OVER ()), 9) END AS score
FROM (SELECT supplier_id, score FROM {composite_score} WHERE score <= 40)
