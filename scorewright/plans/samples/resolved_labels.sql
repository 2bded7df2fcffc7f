SELECT name, label, overturned, (SELECT count(*) FROM {approved_suppliers} a WHERE a.name = n.name) AS suppliers
FROM (
    SELECT name, max((list_name = 'paid')::INT) AS label, count(DISTINCT list_name) = 2 AS overturned
    FROM name_lists
    WHERE list_name IN ('paid', 'refused') AND name IS NOT NULL
    GROUP BY name
) n
