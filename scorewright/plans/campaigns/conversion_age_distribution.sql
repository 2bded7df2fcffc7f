SELECT age_days, count(name) AS buyers, sum(count(name)) OVER (ORDER BY age_days)::BIGINT AS cumulative_buyers
FROM (SELECT unnest(range(92))::INT AS age_days)
LEFT JOIN (
    SELECT name, greatest(date_diff('microsecond', latest_start, min(opened_at)), 0) // 86400000000 AS age_days
    FROM campaign_conversions
    JOIN {known_suppliers} USING (name)
    WHERE opened_at IS NOT NULL
    GROUP BY name, latest_start
) USING (age_days)
GROUP BY age_days
