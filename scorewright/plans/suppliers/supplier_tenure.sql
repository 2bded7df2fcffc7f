SELECT supplier_id,
       greatest(coalesce(approved_at, TIMESTAMP '2015-04-08'), coalesce(created_at, TIMESTAMP '2015-04-08'))
           AS latest_start,
       coalesce(approved_at, created_at, TIMESTAMP '2015-04-08') AS first_valid_start,
       floor(date_diff('second', latest_start, TIMESTAMP '2019-12-31') / 86400)::INT AS latest_days,
       floor(date_diff('second', first_valid_start, TIMESTAMP '2019-12-31') / 86400)::INT AS first_valid_days,
       CASE WHEN latest_days <= 91 THEN 'new' ELSE 'established' END AS cohort
FROM {approved_suppliers}
