WITH cells AS (
    SELECT indicator, value
    FROM {approved_suppliers}
    UNPIVOT INCLUDE NULLS (value FOR indicator IN (
        attach_count, type, fund, service_level_average, instock_service_average, instock_product_average,
        instock_deliverspeed_average, iswin_count, price_level_average, tender_count, semester_tender_count,
        bidconcern_count, semester_bidconcern_count, login_days, semester_login_days, integrity_count,
        contract_rate, instock_honesty_average))
),
indicators AS (
    SELECT unnest([
        'attach_count', 'type', 'fund', 'service_level_average', 'instock_service_average',
        'instock_product_average', 'instock_deliverspeed_average', 'iswin_count', 'price_level_average',
        'tender_count', 'semester_tender_count', 'bidconcern_count', 'semester_bidconcern_count',
        'login_days', 'semester_login_days', 'integrity_count', 'contract_rate', 'instock_honesty_average'
    ]) AS indicator
)
SELECT indicator,
       CASE WHEN indicator = 'type' THEN 'int'
            WHEN indicator LIKE '%count' OR indicator LIKE '%days' THEN 'bigint'
            ELSE 'double' END AS data_type,
       count(cells.indicator) AS row_count,
       count(value) AS non_null,
       count(*) FILTER (value = 0) AS zeros,
       min(value) AS min_value,
       max(value) AS max_value,
       avg(value) AS mean_value
FROM indicators
LEFT JOIN cells USING (indicator)
GROUP BY indicator
