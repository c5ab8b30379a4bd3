-- Every inventory row with its dimension keys and the date of its extract.
-- uses: stg_inventory_cost_txn, dim_item, dim_warehouse, dim_cost_component
SELECT company_key,
       (SELECT coalesce(max(item_key), -1) FROM dim_item d WHERE d.item_code = t.item_code) AS item_key,
       (SELECT coalesce(max(warehouse_key), -1) FROM dim_warehouse d
        WHERE d.company_key = t.company_key AND d.warehouse_code = t.warehouse_code) AS warehouse_key,
       (SELECT coalesce(max(cost_component_key), -1) FROM dim_cost_component d
        WHERE d.cost_component_code = t.cost_component_code) AS cost_component_key,
       txn_timestamp, line_seq, strftime(txn_timestamp, '%Y%m%d')::INT AS txn_date_key, item_code AS source_item_code,
       warehouse_code AS source_warehouse_code, cost_component_code AS source_cost_component_code,
       quantity, unit_cost, total_amount AS transaction_amount,
       round((quantity * unit_cost)::DECIMAL(38, 8), 2)::DOUBLE AS amount_if_recomputed,
       is_quantity_reliable, is_wip, is_deleted,
       (NOT EXISTS (FROM stg_items m WHERE m.item_code = t.item_code))::INT AS is_item_unresolved,
       (NOT EXISTS (FROM stg_warehouses m
                    WHERE m.company_key = t.company_key AND m.warehouse_code = t.warehouse_code))::INT
           AS is_warehouse_unresolved,
       extract_date
FROM stg_inventory_cost_txn t
