-- The four facts side by side per company and month.
-- uses: fct_inventory_transaction_cost, fct_work_order_lead_time, fct_labour_hours_variance
SELECT company_key, make_date(day // 10000, day // 100 % 100, 1) AS month_start,
       sum(transaction_amount) AS stock_spend, sum(work_hours) AS labour_hours, sum(labour_cost) AS labour_cost,
       count(raised) AS orders_raised, count(done) AS orders_completed, avg(lead_time_days_clean) AS avg_lead_days,
       sum(planned_hours) AS planned_hours, sum(actual_hours) AS actual_hours
FROM (
    SELECT company_key, txn_date_key AS day, transaction_amount FROM fct_inventory_transaction_cost WHERE is_deleted = 0
    UNION ALL BY NAME
    SELECT company_key, booked_date_key AS day, work_hours, labour_cost FROM fct_labour_hours WHERE is_deleted = 0
    UNION ALL BY NAME
    SELECT company_key, ordered_date_key AS day, 1 AS raised FROM fct_work_order_lead_time WHERE is_deleted = 0
    UNION ALL BY NAME
    SELECT company_key, completed_date_key AS day, 1 AS done, lead_time_days_clean
    FROM fct_work_order_lead_time WHERE is_deleted = 0
    UNION ALL BY NAME
    SELECT company_key, ordered_date_key AS day, planned_hours, actual_hours
    FROM fct_labour_hours_variance WHERE is_variance_reliable = 1
)
WHERE day IS NOT NULL
GROUP BY ALL
