-- Keys that the inventory fact holds more than once.
-- uses: fct_inventory_transaction_cost
SELECT company_key, if(item_key = -1, NULL, source_item_code) AS item_code,
       if(warehouse_key = -1, NULL, source_warehouse_code) AS warehouse_code,
       if(cost_component_key = -1, NULL, source_cost_component_code) AS cost_component_code,
       txn_timestamp, line_seq, count(*) AS row_count
FROM fct_inventory_transaction_cost
GROUP BY ALL
HAVING row_count > 1
