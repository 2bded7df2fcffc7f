WITH calendar AS (
    SELECT n::INT AS campaign, TIMESTAMP '2019-10-12' + to_days(10 * (n::INT - 1)) AS starts,
           starts + INTERVAL 10 DAY AS ends
    FROM range(1, 9) AS numbers(n)
),
suppliers AS (
    SELECT supplier_id, latest_start,
           coalesce(
               (SELECT min(opened_at) FROM campaign_conversions AS bought WHERE bought.name = supplier.name),
               (SELECT min(TIMESTAMP '1900-01-01') FROM name_lists AS line
                WHERE line.name = supplier.name AND list_name = 'paid'),
               TIMESTAMP '9999-01-01'
           ) AS bought_at
    FROM {approved_suppliers} AS supplier
    JOIN {supplier_tenure} USING (supplier_id)
),
open_suppliers AS (
    FROM calendar JOIN suppliers ON latest_start < starts AND bought_at >= starts
),
clicks AS (
    SELECT campaign, company_id AS supplier_id, count(*) AS clicks
    FROM operator_log
    JOIN user_accounts ON id = user_id
    JOIN calendar ON operate_time < starts
    WHERE operator_type BETWEEN 1 AND 9
    GROUP BY ALL
),
bids AS (
    SELECT campaign, supplier_id, count(*) AS bids, count(*) FILTER (iswin = 1) AS wins,
           count(*) FILTER (tendertime >= starts - INTERVAL 183 DAY) AS recent_bids
    FROM bid_tenders
    JOIN calendar ON tendertime < starts
    GROUP BY ALL
)
SELECT campaign, supplier_id, (bought_at < ends)::INT AS label,
       floor(date_diff('second', latest_start, starts) / 86400) / 365 AS years,
       coalesce(clicks, 0) AS operate_total, coalesce(bids, 0) AS tender_count, coalesce(wins, 0) AS iswin_count,
       coalesce(recent_bids, 0) AS semester_tender_count
FROM open_suppliers
LEFT JOIN clicks USING (campaign, supplier_id)
LEFT JOIN bids USING (campaign, supplier_id)
