-- The rows under every published name, without and with the inventory extracts of 2025.
-- uses: raw_landing, warehouse_build
WITH named(schema_name, table_name, current_rows) AS (
    SELECT layer, table_name, rows_loaded FROM raw_landing WHERE table_name <> 'TOTAL'
    UNION ALL SELECT 'main_' || layer, model, row_count FROM warehouse_build
)
SELECT schema_name, table_name,
       if(table_name LIKE '%inventory%',
          (SELECT count(*) FROM inventory_cost_txn WHERE extract_date <= DATE '2024-12-31'), current_rows) AS first_rows,
       current_rows
FROM named
