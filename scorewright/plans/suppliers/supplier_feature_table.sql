SELECT supplier_id, name, province,
       coalesce(attach_count, 0)::DOUBLE AS attach_count,
       coalesce(type, 0)::DOUBLE AS type,
       coalesce(fund, 0)::DOUBLE AS fund,
       coalesce(service_level_average, 0)::DOUBLE AS service_level_average,
       coalesce(instock_service_average, 0)::DOUBLE AS instock_service_average,
       coalesce(instock_product_average, 0)::DOUBLE AS instock_product_average,
       coalesce(instock_deliverspeed_average, 0)::DOUBLE AS instock_deliverspeed_average,
       coalesce(iswin_count, 0)::DOUBLE AS iswin_count,
       coalesce(price_level_average, 0)::DOUBLE AS price_level_average,
       coalesce(tender_count, 0)::DOUBLE AS tender_count,
       coalesce(semester_tender_count, 0)::DOUBLE AS semester_tender_count,
       coalesce(bidconcern_count, 0)::DOUBLE AS bidconcern_count,
       coalesce(semester_bidconcern_count, 0)::DOUBLE AS semester_bidconcern_count,
       coalesce(login_days, 0)::DOUBLE AS login_days,
       coalesce(semester_login_days, 0)::DOUBLE AS semester_login_days,
       coalesce(integrity_count, 0)::DOUBLE AS integrity_count,
       coalesce(contract_rate, 0)::DOUBLE AS contract_rate,
       coalesce(instock_honesty_average, 0)::DOUBLE AS instock_honesty_average,
       operate_total::DOUBLE AS operate_total,
       latest_days / 365 AS years
FROM {approved_suppliers}
JOIN {click_type_pivot} USING (supplier_id)
JOIN {supplier_tenure} USING (supplier_id)
