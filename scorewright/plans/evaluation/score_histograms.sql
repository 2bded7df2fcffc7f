SELECT b.scope, band, 10 * band AS lower_bound, count(score) AS suppliers
FROM (SELECT scope, unnest(range(10))::INT AS band FROM (VALUES ('all'), ('residual')) scopes (scope)) b
LEFT JOIN (
    SELECT 'all' AS scope, score FROM {composite_score}
    UNION ALL
    SELECT 'residual', score FROM {residual_supplier_scores}
) s ON s.scope = b.scope AND score >= 10 * band AND (score < 10 * band + 10 OR band = 9)
GROUP BY b.scope, band
