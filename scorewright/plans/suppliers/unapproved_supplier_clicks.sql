SELECT p.supplier_id, r.name, r.state,
       r.id IN (SELECT supplier_id FROM supplier_metrics) AS has_metrics,
       p.operate_total
FROM {click_type_pivot} p
JOIN supplier_registry r ON r.id = p.supplier_id
WHERE NOT p.approved AND p.operate_total > 0
