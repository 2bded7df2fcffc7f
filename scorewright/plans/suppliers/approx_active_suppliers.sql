SELECT bid_month, coalesce(home, 'all') AS region, count(*) AS bids,
       count(DISTINCT supplier_id) AS bidders,
       count(DISTINCT supplier_id) FILTER (iswin = 1) AS winners
FROM (
    SELECT date_trunc('month', tendertime)::DATE AS bid_month, supplier_id, iswin,
           CASE WHEN province IN ('上海市', '江苏省', '浙江省', '安徽省') THEN 'delta' ELSE 'other' END AS home
    FROM bid_tenders
    JOIN supplier_registry ON id = supplier_id
    WHERE tendertime IS NOT NULL
)
GROUP BY bid_month, ROLLUP (home)
