WITH followed AS (
    SELECT campaign, name,
           (SELECT count(DISTINCT call_id) FROM call_outcomes c WHERE c.campaign = l.campaign AND c.name = l.name)
               AS made,
           CASE WHEN NOT EXISTS (FROM call_outcomes c WHERE c.campaign = l.campaign AND c.name = l.name)
           THEN 'not_called' ELSE coalesce(
               (SELECT ['refused', 'accepted', 'undecided'][intent + 1] FROM call_outcomes c
                WHERE c.campaign = l.campaign AND c.name = l.name AND intent IN (0, 1, 2)
                ORDER BY called_at DESC NULLS LAST, call_id DESC LIMIT 1), 'no_answer') END AS outcome,
           (SELECT min(v.campaign) FROM campaign_conversions v
            WHERE v.name = l.name AND v.campaign - l.campaign IN (0, 1)) - campaign AS bought_after
    FROM (SELECT DISTINCT campaign, name FROM campaign_leads WHERE name IS NOT NULL) l
)
SELECT campaign, outcome, count(name) AS leads, coalesce(sum(made), 0)::BIGINT AS calls,
       count(*) FILTER (bought_after = 0) AS bought, count(*) FILTER (bought_after = 1) AS bought_next,
       count(bought_after) / nullif(count(name), 0) AS purchase_rate
FROM (SELECT DISTINCT campaign, unnest(['not_called', 'no_answer', 'refused', 'accepted', 'undecided']) AS outcome
      FROM campaign_leads)
LEFT JOIN followed USING (campaign, outcome)
GROUP BY campaign, outcome
