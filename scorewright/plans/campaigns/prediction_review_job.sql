SELECT name,
       CASE WHEN name IN (SELECT name FROM campaign_leads WHERE probability >= 0.5) THEN 'hit' ELSE 'miss' END
           AS outcome,
       coalesce(name IN (SELECT name FROM supplier_registry), false) AS registered,
       supplier_id, attach_count, type, fund, service_level_average, instock_service_average,
       instock_product_average, instock_deliverspeed_average, iswin_count, price_level_average,
       tender_count, semester_tender_count, bidconcern_count, semester_bidconcern_count, login_days,
       semester_login_days, integrity_count, contract_rate, instock_honesty_average, regchecktime,
       createtime
FROM (
    SELECT name FROM name_lists WHERE list_name = 'paid_latest' AND name IS NOT NULL
    EXCEPT
    SELECT name FROM name_lists WHERE list_name = 'paid'
)
LEFT JOIN (
    FROM {approved_suppliers} QUALIFY row_number() OVER (PARTITION BY name ORDER BY supplier_id) = 1
) USING (name)
