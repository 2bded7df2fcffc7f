SELECT supplier_id, name, province, round(years * 365)::INT AS tenure_days, operate_total::BIGINT AS operate_total,
       CASE WHEN years <= 0.0192 THEN 1
            WHEN years BETWEEN 0.0685 AND 0.0959 THEN 2
            WHEN years BETWEEN 0.1507 AND 0.1781 THEN 3 END AS contact_window
FROM {sample_build_job}
WHERE dataset = 'candidate' AND contact_window IS NOT NULL
