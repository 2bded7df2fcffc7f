SELECT 'no_metrics' AS check_name, count(*) AS checked,
       count(*) FILTER (state = 2 AND id NOT IN (SELECT supplier_id FROM supplier_metrics)) AS failed
FROM supplier_registry
UNION ALL
SELECT 'no_valid_time', count(*), count(*) FILTER (approved_at IS NULL AND created_at IS NULL)
FROM {registration_times}
UNION ALL
SELECT 'member_not_listed', count(*),
       count(*) FILTER (vip_level = 3 AND NOT EXISTS (FROM name_lists n WHERE list_name = 'paid' AND n.name = r.name))
FROM supplier_registry r
UNION ALL
SELECT 'orphan_metrics', count(*), count(*) FILTER (supplier_id NOT IN (SELECT id FROM supplier_registry))
FROM supplier_metrics
UNION ALL
SELECT 'orphan_account', count(*), count(*) FILTER (NOT EXISTS (FROM supplier_registry r WHERE r.id = company_id))
FROM user_accounts
UNION ALL
SELECT 'orphan_click', count(*), count(*) FILTER (NOT EXISTS (FROM user_accounts a WHERE a.id = user_id))
FROM operator_log
UNION ALL
SELECT 'bad_click_type', count(*), count(*) FILTER (operator_type IS NULL OR operator_type NOT BETWEEN 1 AND 9)
FROM operator_log
UNION ALL
SELECT 'unapproved_click', count(*),
       count(*) FILTER (user_id IN (
           SELECT a.id
           FROM user_accounts a
           JOIN supplier_registry r ON r.id = a.company_id
           WHERE r.id NOT IN (SELECT supplier_id FROM {approved_suppliers})))
FROM operator_log
