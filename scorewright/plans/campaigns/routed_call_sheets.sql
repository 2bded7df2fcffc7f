SELECT campaign, lead_rank,
       CASE WHEN lead_rank <= 50 THEN 'product'
            WHEN province IN ('上海市', '江苏省', '浙江省', '安徽省') THEN 'delta'
            ELSE 'other' END AS route,
       name AS company, province,
       NULL::VARCHAR AS contact,
       NULL::VARCHAR AS phone,
       NULL::VARCHAR AS purchase_intent,
       NULL::VARCHAR AS reason,
       NULL::VARCHAR AS subscribed,
       NULL::VARCHAR AS still_trading,
       NULL::VARCHAR AS unfulfilled_bids,
       NULL::VARCHAR AS payment_arrears,
       NULL::VARCHAR AS remarks
FROM {quota_leads}
