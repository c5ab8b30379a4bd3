-- Stock spend per company, warehouse and cost component.
-- uses: fct_inventory_transaction_cost
SELECT *, spend / nullif(sum(spend) OVER (PARTITION BY company_key), 0) AS company_share
FROM (
    SELECT company_key, if(warehouse_key = -1, 'UNKNOWN', source_warehouse_code) AS warehouse_code,
           if(cost_component_key = -1, 'UNKNOWN', source_cost_component_code) AS cost_component_code,
           count(*) AS txn_count, sum(transaction_amount) AS spend,
           sum(transaction_amount) FILTER (is_wip = 1) AS wip_spend
    FROM fct_inventory_transaction_cost WHERE is_deleted = 0 GROUP BY ALL
)
