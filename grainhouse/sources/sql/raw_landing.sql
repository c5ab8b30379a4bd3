-- The manifest of a complete landing.
WITH landed(layer, table_name, rows_loaded, column_count) AS (
    SELECT 'raw', 'company_master', count(*), 7 FROM company_master
    UNION ALL SELECT 'raw', 'item_master', count(*), 5 FROM item_master
    UNION ALL SELECT 'raw', 'warehouse_master', count(*), 4 FROM warehouse_master
    UNION ALL SELECT 'raw', 'cost_component_master', count(*), 2 FROM cost_component_master
    UNION ALL SELECT 'raw', 'work_centre_master', count(*), 5 FROM work_centre_master
    UNION ALL SELECT 'raw', 'inventory_cost_txn', count(*), 12 FROM inventory_cost_txn
    UNION ALL SELECT 'raw', 'time_entries_modern', count(*), 11 FROM time_entries_modern
    UNION ALL SELECT 'raw', 'time_entries_legacy', count(*), 7 FROM time_entries_legacy
    UNION ALL SELECT 'raw', 'work_orders', count(*), 9 FROM work_orders
    UNION ALL SELECT 'raw', 'production_operations', count(*), 9 FROM production_operations
)
SELECT * FROM landed
UNION ALL SELECT 'raw', 'TOTAL', sum(rows_loaded)::BIGINT, NULL FROM landed
UNION ALL SELECT 'ml', 'defect_labels', count(*), 8 FROM defect_labels
