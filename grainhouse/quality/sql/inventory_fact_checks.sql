-- The checks on the inventory fact.
-- uses: fct_inventory_transaction_cost, dim_company, dim_date
WITH counted(model, column_name, check_name, failures) AS (
    SELECT 'fct_inventory_transaction_cost', 'company_key', 'not_null', count(*) - count(company_key)
    FROM fct_inventory_transaction_cost
    UNION ALL
    SELECT 'fct_inventory_transaction_cost', 'company_key', 'relationships', count(f.company_key)
    FROM fct_inventory_transaction_cost f ANTI JOIN dim_company d ON d.company_key = f.company_key
    UNION ALL
    SELECT 'fct_inventory_transaction_cost', 'item_key', 'not_null', count(*) - count(item_key)
    FROM fct_inventory_transaction_cost
    UNION ALL
    SELECT 'fct_inventory_transaction_cost', 'item_key', 'relationships', count(f.item_key)
    FROM fct_inventory_transaction_cost f ANTI JOIN dim_item d ON d.item_key = f.item_key
    UNION ALL
    SELECT 'fct_inventory_transaction_cost', 'warehouse_key', 'not_null', count(*) - count(warehouse_key)
    FROM fct_inventory_transaction_cost
    UNION ALL
    SELECT 'fct_inventory_transaction_cost', 'warehouse_key', 'relationships', count(f.warehouse_key)
    FROM fct_inventory_transaction_cost f ANTI JOIN dim_warehouse d ON d.warehouse_key = f.warehouse_key
    UNION ALL
    SELECT 'fct_inventory_transaction_cost', 'cost_component_key', 'not_null', count(*) - count(cost_component_key)
    FROM fct_inventory_transaction_cost
    UNION ALL
    SELECT 'fct_inventory_transaction_cost', 'cost_component_key', 'relationships', count(f.cost_component_key)
    FROM fct_inventory_transaction_cost f ANTI JOIN dim_cost_component d ON d.cost_component_key = f.cost_component_key
    UNION ALL
    SELECT 'fct_inventory_transaction_cost', 'txn_date_key', 'relationships', count(f.txn_date_key)
    FROM fct_inventory_transaction_cost f ANTI JOIN dim_date d ON d.date_key = f.txn_date_key
    UNION ALL
    SELECT 'fct_inventory_transaction_cost', 'transaction_amount', 'not_null', count(*) - count(transaction_amount)
    FROM fct_inventory_transaction_cost
    UNION ALL
    SELECT 'fct_inventory_transaction_cost', 'is_quantity_reliable', 'accepted_values', count(DISTINCT is_quantity_reliable)
    FROM fct_inventory_transaction_cost WHERE is_quantity_reliable NOT IN (0, 1)
    UNION ALL
    SELECT 'fct_inventory_transaction_cost', 'grain', 'unique_combination', count(*)
    FROM (SELECT company_key, item_key, warehouse_key, cost_component_key, txn_timestamp, line_seq
          FROM fct_inventory_transaction_cost GROUP BY ALL HAVING count(*) > 1)
)
SELECT *, CASE WHEN failures = 0 THEN 'PASS' WHEN column_name = 'grain' AND failures <= 9 THEN 'WARN'
               ELSE 'ERROR' END AS status FROM counted
