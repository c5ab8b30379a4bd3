-- Rows and totals per extract and company, raw and in the facts.
-- uses: fct_inventory_transaction_cost, fct_work_order_lead_time, fct_labour_hours_variance
WITH counted(source_table, in_fact, company_key, measure) AS (
    SELECT 'inventory_cost_txn', false, company_code, total_amount FROM inventory_cost_txn
    UNION ALL SELECT 'time_entries_modern', false, company_code, work_hours FROM time_entries_modern
    UNION ALL SELECT 'time_entries_legacy', false, co, hours_worked FROM time_entries_legacy
    UNION ALL SELECT 'work_orders', false, company_code, estimated_value FROM work_orders
    UNION ALL SELECT 'production_operations', false, company_code, planned_amount FROM production_operations
    UNION ALL SELECT 'inventory_cost_txn', true, company_key, transaction_amount FROM fct_inventory_transaction_cost
    UNION ALL SELECT if(source_system = 'LEGACY', 'time_entries_legacy', 'time_entries_modern'), true, company_key,
                     work_hours_as_sourced FROM fct_labour_hours
    UNION ALL SELECT 'work_orders', true, company_key, estimated_value FROM fct_work_order_lead_time
    UNION ALL SELECT 'production_operations', true, company_key, planned_amount FROM fct_labour_hours_variance
)
SELECT source_table, company_key, count(*) FILTER (NOT in_fact) AS source_rows,
       count(*) FILTER (in_fact) AS staged_rows, staged_rows AS fact_rows, source_rows - staged_rows AS dropped_rows,
       sum(measure) FILTER (NOT in_fact) AS source_total, sum(measure) FILTER (in_fact) AS fact_total
FROM counted
GROUP BY source_table, company_key
