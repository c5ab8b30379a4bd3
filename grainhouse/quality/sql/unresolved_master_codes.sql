-- Codes on live inventory rows that their master lacks.
-- uses: live_inventory, stg_companies, stg_items, stg_warehouses, stg_cost_components
SELECT kind, company_key, code, count(*) AS row_count, sum(total_amount) AS amount,
       min(extract_date) AS first_extract_date, max(extract_date) AS last_extract_date
FROM (
    SELECT 'ITEM' AS kind, item_code AS code, * FROM live_inventory ANTI JOIN stg_items USING (item_code)
    UNION ALL SELECT 'WAREHOUSE', warehouse_code, *
              FROM live_inventory ANTI JOIN stg_warehouses USING (company_key, warehouse_code)
    UNION ALL SELECT 'COST_COMPONENT', cost_component_code, *
              FROM live_inventory ANTI JOIN stg_cost_components USING (cost_component_code)
    UNION ALL SELECT 'COMPANY', NULL, * FROM live_inventory ANTI JOIN stg_companies USING (company_key)
)
GROUP BY ALL
