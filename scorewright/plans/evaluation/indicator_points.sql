SELECT supplier_id,
       CASE WHEN attach_count > 20 THEN 100 ELSE 5 * attach_count END::DOUBLE AS attach_count,
       CASE type WHEN 1 THEN 100 WHEN 2 THEN 50 WHEN 3 THEN 0 ELSE type END::DOUBLE AS type,
       CASE WHEN fund > 500000 THEN 100 WHEN fund > 100000 THEN 80 WHEN fund > 10000 THEN 60
            WHEN fund > 1000 THEN 30 WHEN fund <= 1000 THEN 10 END::DOUBLE AS fund,
       20 * service_level_average AS service_level_average,
       20 * instock_service_average AS instock_service_average,
       20 * instock_product_average AS instock_product_average,
       20 * instock_deliverspeed_average AS instock_deliverspeed_average,
       100 * (iswin_count - min(iswin_count) OVER ())
           / greatest(max(iswin_count) OVER () - min(iswin_count) OVER (), 1)
           AS iswin_count,
       20 * price_level_average AS price_level_average,
       100 * (tender_count - min(tender_count) OVER ())
           / greatest(max(tender_count) OVER () - min(tender_count) OVER (), 1)
           AS tender_count,
       100 * (semester_tender_count - min(semester_tender_count) OVER ())
           / greatest(max(semester_tender_count) OVER () - min(semester_tender_count) OVER (), 1)
           AS semester_tender_count,
       100 * (bidconcern_count - min(bidconcern_count) OVER ())
           / greatest(max(bidconcern_count) OVER () - min(bidconcern_count) OVER (), 1)
           AS bidconcern_count,
       100 * (semester_bidconcern_count - min(semester_bidconcern_count) OVER ())
           / greatest(max(semester_bidconcern_count) OVER () - min(semester_bidconcern_count) OVER (), 1)
           AS semester_bidconcern_count,
       100 * (login_days - min(login_days) OVER ())
           / greatest(max(login_days) OVER () - min(login_days) OVER (), 1)
           AS login_days,
       100 * (semester_login_days - min(semester_login_days) OVER ())
           / greatest(max(semester_login_days) OVER () - min(semester_login_days) OVER (), 1)
           AS semester_login_days,
       2 * integrity_count::DOUBLE AS integrity_count,
       100 * contract_rate AS contract_rate,
       20 * instock_honesty_average AS instock_honesty_average
FROM {approved_suppliers}
