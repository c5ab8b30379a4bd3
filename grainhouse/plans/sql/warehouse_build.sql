-- The row count of every model.
-- uses: stg_work_centres, dim_company, service_modules, dim_date
-- uses: fct_inventory_transaction_cost, fct_labour_hours, fct_work_order_lead_time, fct_labour_hours_variance
SELECT 'staging' AS layer, 'stg_companies' AS model, count(*) AS row_count FROM stg_companies
UNION ALL SELECT 'staging', 'stg_items', count(*) FROM stg_items
UNION ALL SELECT 'staging', 'stg_warehouses', count(*) FROM stg_warehouses
UNION ALL SELECT 'staging', 'stg_cost_components', count(*) FROM stg_cost_components
UNION ALL SELECT 'staging', 'stg_work_centres', count(*) FROM stg_work_centres
UNION ALL SELECT 'staging', 'stg_inventory_cost_txn', count(*) FROM stg_inventory_cost_txn
UNION ALL SELECT 'staging', 'stg_time_entries_modern', count(*) FROM stg_time_entries_modern
UNION ALL SELECT 'staging', 'stg_time_entries_legacy', count(*) FROM stg_time_entries_legacy
UNION ALL SELECT 'staging', 'stg_work_orders', count(*) FROM stg_work_orders
UNION ALL SELECT 'staging', 'stg_production_operations', count(*) FROM stg_production_operations
UNION ALL SELECT 'intermediate', 'int_time_entries_unioned', count(*) FROM int_time_entries_unioned
UNION ALL SELECT 'marts', 'dim_company', count(*) FROM dim_company
UNION ALL SELECT 'marts', 'dim_service_module', count(*) FROM service_modules
UNION ALL SELECT 'marts', 'dim_item', count(*) FROM dim_item
UNION ALL SELECT 'marts', 'dim_warehouse', count(*) FROM dim_warehouse
UNION ALL SELECT 'marts', 'dim_cost_component', count(*) FROM dim_cost_component
UNION ALL SELECT 'marts', 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'marts', 'fct_inventory_transaction_cost', count(*) FROM fct_inventory_transaction_cost
UNION ALL SELECT 'marts', 'fct_labour_hours', count(*) FROM fct_labour_hours
UNION ALL SELECT 'marts', 'fct_work_order_lead_time', count(*) FROM fct_work_order_lead_time
UNION ALL SELECT 'marts', 'fct_labour_hours_variance', count(*) FROM fct_labour_hours_variance
