SELECT * EXCLUDE (approved, created),
       CASE WHEN year(approved) > 0 AND strftime(approved, '%Y-%m-%d %H:%M:%S') = regchecktime
            THEN approved END AS approved_at,
       CASE WHEN year(created) > 0 AND strftime(created, '%Y-%m-%d %H:%M:%S') = createtime
            THEN created END AS created_at
FROM (
    SELECT *,
           try_strptime(regchecktime, '%Y-%m-%d %H:%M:%S') AS approved,
           try_strptime(createtime, '%Y-%m-%d %H:%M:%S') AS created
    FROM supplier_registry
)
