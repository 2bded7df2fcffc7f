WITH cells AS (
    SELECT supplier_id, feature,
           CASE WHEN min(value) OVER population = max(value) OVER population THEN 0
                ELSE (value - avg(value) OVER population) / stddev_pop(value) OVER population END AS z
    FROM {supplier_feature_table}
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (supplier_id, name, province))))
    WINDOW population AS (PARTITION BY feature)
)
SELECT supplier_id, (outcome = 'paid')::INT AS label,
       max(z) FILTER (feature = 'attach_count') AS attach_count,
       max(z) FILTER (feature = 'type') AS type,
       max(z) FILTER (feature = 'fund') AS fund,
       max(z) FILTER (feature = 'service_level_average') AS service_level_average,
       max(z) FILTER (feature = 'instock_service_average') AS instock_service_average,
       max(z) FILTER (feature = 'instock_product_average') AS instock_product_average,
       max(z) FILTER (feature = 'instock_deliverspeed_average') AS instock_deliverspeed_average,
       max(z) FILTER (feature = 'iswin_count') AS iswin_count,
       max(z) FILTER (feature = 'price_level_average') AS price_level_average,
       max(z) FILTER (feature = 'tender_count') AS tender_count,
       max(z) FILTER (feature = 'semester_tender_count') AS semester_tender_count,
       max(z) FILTER (feature = 'bidconcern_count') AS bidconcern_count,
       max(z) FILTER (feature = 'semester_bidconcern_count') AS semester_bidconcern_count,
       max(z) FILTER (feature = 'login_days') AS login_days,
       max(z) FILTER (feature = 'semester_login_days') AS semester_login_days,
       max(z) FILTER (feature = 'integrity_count') AS integrity_count,
       max(z) FILTER (feature = 'contract_rate') AS contract_rate,
       max(z) FILTER (feature = 'instock_honesty_average') AS instock_honesty_average,
       max(z) FILTER (feature = 'operate_total') AS operate_total,
       max(z) FILTER (feature = 'years') AS years
FROM cells
JOIN {supplier_outcomes} USING (supplier_id)
WHERE outcome IN ('paid', 'refused')
GROUP BY supplier_id, outcome
