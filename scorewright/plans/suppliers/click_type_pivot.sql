SELECT r.id AS supplier_id,
       r.id IN (SELECT supplier_id FROM {approved_suppliers}) AS approved,
       count(*) FILTER (l.operator_type = 1) AS type1,
       count(*) FILTER (l.operator_type = 2) AS type2,
       count(*) FILTER (l.operator_type = 3) AS type3,
       count(*) FILTER (l.operator_type = 4) AS type4,
       count(*) FILTER (l.operator_type = 5) AS type5,
       count(*) FILTER (l.operator_type = 6) AS type6,
       count(*) FILTER (l.operator_type = 7) AS type7,
       count(*) FILTER (l.operator_type = 8) AS type8,
       count(*) FILTER (l.operator_type = 9) AS type9,
       count(*) FILTER (l.operator_type BETWEEN 1 AND 9) AS operate_total
FROM supplier_registry r
LEFT JOIN user_accounts a ON a.company_id = r.id
LEFT JOIN operator_log l ON l.user_id = a.id
GROUP BY r.id
