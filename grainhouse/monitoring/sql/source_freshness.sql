-- The age of each company's newest row per feed on 2025-02-01.
-- uses: fct_inventory_transaction_cost, fct_labour_hours, fct_work_order_lead_time
SELECT company_key, feed, max(strptime(day::VARCHAR, '%Y%m%d')::DATE) FILTER (day <= 20250201) AS last_date,
       (DATE '2025-02-01' - last_date)::INT AS days_behind,
       CASE WHEN days_behind >= 3 THEN 'STALE' WHEN days_behind < 3 THEN 'FRESH' ELSE 'NO_DATA' END AS status
FROM (SELECT company_code AS company_key, unnest(['inventory', 'labour', 'work_orders']) AS feed FROM company_master)
LEFT JOIN (
    SELECT 'inventory' AS feed, company_key, txn_date_key AS day
    FROM fct_inventory_transaction_cost WHERE is_deleted = 0
    UNION ALL SELECT 'labour', company_key, booked_date_key FROM fct_labour_hours WHERE is_deleted = 0
    UNION ALL SELECT 'work_orders', company_key, ordered_date_key FROM fct_work_order_lead_time WHERE is_deleted = 0
) USING (company_key, feed)
GROUP BY company_key, feed
