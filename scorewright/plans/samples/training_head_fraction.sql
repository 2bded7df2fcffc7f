SELECT share_pct, supplier_id, label, row_no
FROM (
    SELECT *, unnest([25, 50, 100]) AS share_pct
    FROM (
        SELECT *, row_number() OVER (ORDER BY supplier_id) AS row_no, count(*) OVER () AS n
        FROM {established_samples}
    )
)
WHERE row_no <= n * share_pct // 100
