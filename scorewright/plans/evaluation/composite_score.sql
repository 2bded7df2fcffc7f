SELECT *,
       CASE WHEN min(total) OVER () = max(total) OVER () THEN 0 * total
            ELSE round(100 * (total - min(total) OVER ()) / (max(total) OVER () - min(total) OVER ()), 9) END AS score
FROM (
    SELECT supplier_id,
           (0.1 * attach_count + 0.2 * type + 0.3 * fund + 0.1 * service_level_average) / 0.7 AS commerce,
           (0.1 * instock_service_average + 0.15 * instock_product_average
            + 0.25 * instock_deliverspeed_average + 0.3 * iswin_count) / 0.8 AS technical,
           price_level_average AS price,
           (0.1 * (tender_count + bidconcern_count + login_days
                   + semester_tender_count + semester_bidconcern_count + semester_login_days)
            + 0.15 * integrity_count + 0.05 * contract_rate + 0.05 * instock_honesty_average) / 0.85 AS credit,
           0.2 * commerce + 0.3 * technical + 0.1 * price + 0.4 * credit AS total
    FROM {indicator_points}
)
