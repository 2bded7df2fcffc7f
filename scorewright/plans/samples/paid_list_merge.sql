SELECT name,
       CASE WHEN NOT bool_or(list_name = 'paid') THEN 'added'
            WHEN bool_or(list_name = 'paid_latest') THEN 'kept'
            ELSE 'absent' END AS status,
       bool_or(list_name = 'refused') AS had_refused
FROM name_lists
WHERE name IS NOT NULL
GROUP BY name
HAVING bool_or(list_name IN ('paid', 'paid_latest'))
