-- Nulls, blanks and padding in the code columns of the large extracts.
WITH columns(table_name, column_name, stored) AS (
    SELECT 'inventory_cost_txn', 'item_code', coalesce(list(item_code), []) FROM inventory_cost_txn
    UNION ALL SELECT 'inventory_cost_txn', 'warehouse_code', coalesce(list(warehouse_code), []) FROM inventory_cost_txn
    UNION ALL SELECT 'inventory_cost_txn', 'cost_component_code', coalesce(list(cost_component_code), []) FROM inventory_cost_txn
    UNION ALL SELECT 'time_entries_modern', 'employee_code', coalesce(list(employee_code), []) FROM time_entries_modern
    UNION ALL SELECT 'time_entries_modern', 'order_no', coalesce(list(order_no), []) FROM time_entries_modern
    UNION ALL SELECT 'time_entries_modern', 'work_centre_code', coalesce(list(work_centre_code), []) FROM time_entries_modern
    UNION ALL SELECT 'time_entries_legacy', 'emp_id', coalesce(list(emp_id), []) FROM time_entries_legacy
    UNION ALL SELECT 'time_entries_legacy', 'job_ref', coalesce(list(job_ref), []) FROM time_entries_legacy
    UNION ALL SELECT 'work_orders', 'order_no', coalesce(list(order_no), []) FROM work_orders
    UNION ALL SELECT 'work_orders', 'customer_code', coalesce(list(customer_code), []) FROM work_orders
    UNION ALL SELECT 'production_operations', 'production_order', coalesce(list(production_order), []) FROM production_operations
    UNION ALL SELECT 'production_operations', 'work_centre_code', coalesce(list(work_centre_code), []) FROM production_operations
), filled AS (
    SELECT *, [v FOR v IN stored IF trim(v, ' ') <> ''] AS codes FROM columns
)
SELECT table_name, column_name, len(stored) AS row_count, len([v FOR v IN stored IF v IS NULL]) AS null_rows,
       len([v FOR v IN stored IF trim(v, ' ') = '']) AS blank_rows,
       len([v FOR v IN codes IF trim(v, ' ') <> v]) AS padded_rows, len(list_distinct(codes)) AS distinct_raw,
       len(list_distinct([trim(v, ' ') FOR v IN codes])) AS distinct_trimmed,
       coalesce(len([n FOR n IN map_values(list_histogram([trim(v, ' ') FOR v IN list_distinct(codes)])) IF n > 1]), 0)
           AS split_values
FROM filled
