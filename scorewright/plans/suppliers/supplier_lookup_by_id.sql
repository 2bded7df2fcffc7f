SELECT line_no, cell, supplier_id, r.id IS NOT NULL AS found, r.name, r.province, r.state
FROM (FROM member_id_sheet UNPIVOT (supplier_id FOR cell IN (id_1, id_2, id_3, id_4)))
LEFT JOIN supplier_registry r ON r.id = supplier_id
