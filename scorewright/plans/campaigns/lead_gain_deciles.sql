SELECT campaign, decile, count(*) AS leads, count(*) FILTER (label = 1) AS hits, min(probability) AS min_probability,
       sum(hits) OVER (PARTITION BY campaign ORDER BY decile) / nullif(sum(hits) OVER (PARTITION BY campaign), 0)
           AS cumulative_gain
FROM (
    SELECT *,
           (1 + 10 * (row_number() OVER (PARTITION BY campaign ORDER BY probability DESC, lead_id) - 1)
               // count(*) OVER (PARTITION BY campaign))::INT AS decile
    FROM {labelled_leads}
    WHERE name IS NOT NULL AND probability BETWEEN 0 AND 1
)
GROUP BY campaign, decile
