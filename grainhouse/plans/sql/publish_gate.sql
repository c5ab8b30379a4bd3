-- Which marts pass the gate. A mart is blocked by an error anywhere upstream of it.
-- uses: check_results, warehouse_build
WITH upstream(model, inputs) AS (VALUES
    ('dim_company', ['company_master']),
    ('dim_item', ['item_master']),
    ('fct_inventory_transaction_cost',
        ['company_master', 'item_master', 'dim_item', 'dim_warehouse', 'dim_cost_component']),
    ('fct_work_order_lead_time', ['company_master', 'dim_service_module']),
    ('fct_labour_hours', ['company_master', 'dim_service_module', 'time_entries_modern']),
    ('fct_labour_hours_variance', ['company_master', 'dim_service_module', 'time_entries_modern', 'fct_labour_hours'])
), tally AS (
    SELECT model, count(*) FILTER (status = 'ERROR') AS errors, count(*) FILTER (status = 'WARN') AS warnings
    FROM check_results GROUP BY model
), verdicts AS (
    SELECT model, errors, warnings, row_count,
           CASE WHEN EXISTS (FROM tally t WHERE t.errors > 0 AND list_contains(inputs, t.model)) THEN 'BLOCKED'
                WHEN errors > 0 THEN 'FAILED' ELSE 'PUBLISHED' END AS status
    FROM warehouse_build JOIN tally USING (model) LEFT JOIN upstream USING (model)
)
SELECT model, errors, warnings, status, if(status = 'PUBLISHED', row_count, NULL) AS published_rows FROM verdicts
