SELECT supplier_id, count(*) AS tender_count,
       count(*) FILTER (iswin = 1) AS iswin_count,
       count(*) FILTER (tendertime >= TIMESTAMP '2019-07-01' AND tendertime < TIMESTAMP '2019-12-31')
           AS semester_tender_count,
       max(tendertime) AS last_tender_at
FROM bid_tenders
WHERE supplier_id IS NOT NULL
GROUP BY supplier_id
