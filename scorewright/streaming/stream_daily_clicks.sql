SELECT operate_time::DATE AS click_day, operator_type,
       count(DISTINCT log_id) AS click_count,
       count(DISTINCT log_id) FILTER (user_id IS NULL) AS anonymous_count,
       count(DISTINCT user_id) AS account_count
FROM operator_log
WHERE operate_time IS NOT NULL AND operator_type BETWEEN 1 AND 9
GROUP BY click_day, operator_type
