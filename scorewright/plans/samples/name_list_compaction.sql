SELECT list_name, name, note, count(*) AS copies
FROM name_lists
GROUP BY list_name, name, note
