SELECT campaign, count(*) AS leads, count(*) FILTER (label = 1) AS positives,
       avg(((probability > 0.5) = (label = 1))::INT) AS accuracy,
       (sum(mean_rank * label) - positives * (positives + 1) / 2) / nullif(positives * (leads - positives), 0)
           AS roc_auc,
       avg(-ln(greatest(CASE WHEN label = 1 THEN probability ELSE 1 - probability END, 1e-15))) AS log_loss
FROM (
    SELECT *,
           rank() OVER (PARTITION BY campaign ORDER BY probability)
               + (count(*) OVER (PARTITION BY campaign, probability) - 1) / 2 AS mean_rank
    FROM {labelled_leads}
    WHERE name IS NOT NULL AND probability BETWEEN 0 AND 1
)
GROUP BY campaign
