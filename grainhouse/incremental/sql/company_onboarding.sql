-- Each company's rows in a full build, and none before for those based outside the reporting zone.
-- uses: dim_company, dim_warehouse
-- uses: fct_inventory_transaction_cost, fct_labour_hours, fct_work_order_lead_time, fct_labour_hours_variance
WITH built(model, company_key, total) AS (
    SELECT 'dim_company', company_key, NULL FROM dim_company
    UNION ALL SELECT 'dim_warehouse', company_key, NULL FROM dim_warehouse
    UNION ALL SELECT 'fct_inventory_transaction_cost', company_key, transaction_amount FROM fct_inventory_transaction_cost
    UNION ALL SELECT 'fct_labour_hours', company_key, work_hours FROM fct_labour_hours
    UNION ALL SELECT 'fct_work_order_lead_time', company_key, lead_time_days_clean FROM fct_work_order_lead_time
    UNION ALL SELECT 'fct_labour_hours_variance', company_key, actual_hours FROM fct_labour_hours_variance
)
SELECT model, company_key, count(*) FILTER (coalesce(local_timezone, 'Europe/Oslo') = 'Europe/Oslo') AS rows_before,
       count(*) AS rows_after, sum(total) AS control_total
FROM built LEFT JOIN stg_companies USING (company_key)
GROUP BY ALL
