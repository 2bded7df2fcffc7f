SELECT name, call_id, campaign, called_at, intent, count(DISTINCT call_id) OVER (PARTITION BY name) AS calls
FROM call_outcomes
WHERE name IS NOT NULL AND intent IN (0, 1, 2)
QUALIFY row_number() OVER (PARTITION BY name ORDER BY called_at DESC NULLS LAST, call_id DESC) = 1
