SELECT supplier_id,
       first_valid_days / 365 AS years,
       CASE WHEN tender_count = 0 THEN 0 ELSE 0.7 * 2 * years * semester_tender_count / tender_count END AS tender_term,
       CASE WHEN login_days = 0 THEN 0 ELSE 0.3 * 2 * years * semester_login_days / login_days END AS login_term,
       round(tender_term + login_term, 9) AS activeness
FROM {approved_suppliers}
JOIN {supplier_tenure} USING (supplier_id)
