SELECT r.id AS supplier_id, operator_type, count(*) AS operate_num, max(operate_time) AS last_click_at
FROM operator_log l
JOIN user_accounts a ON a.id = l.user_id
JOIN supplier_registry r ON r.id = a.company_id
WHERE operator_type BETWEEN 1 AND 9
GROUP BY r.id, operator_type
