SELECT list_name, name, r.id IS NOT NULL AS found,
       count(r.id) OVER (PARTITION BY list_name, name) AS matches,
       r.id AS supplier_id, r.province, r.state
FROM (SELECT DISTINCT list_name, name FROM name_lists WHERE name IS NOT NULL)
LEFT JOIN supplier_registry r USING (name)
QUALIFY row_number() OVER (PARTITION BY list_name, name ORDER BY r.id) = 1
