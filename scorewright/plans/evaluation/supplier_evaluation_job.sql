SELECT supplier_id, tender_count, semester_tender_count, bidconcern_count, semester_bidconcern_count,
       login_days, semester_login_days, score, years, activeness,
       CASE WHEN years <= 0.5 THEN 'new'
            WHEN score IS NULL THEN 'unscored'
            WHEN score <= 20 THEN 'old_low'
            WHEN activeness <= 0.1 THEN 'old_high_dormant'
            WHEN activeness <= 0.4 THEN 'old_high_fading'
            ELSE 'old_high_active' END AS segment
FROM supplier_metrics
JOIN {composite_score} USING (supplier_id)
JOIN {supplier_activeness} USING (supplier_id)
