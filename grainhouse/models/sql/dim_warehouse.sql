-- Warehouses and the unknown member. A rank stands in for the hashed key.
-- uses: stg_warehouses
SELECT dense_rank() OVER (ORDER BY company_key, warehouse_code) AS warehouse_key, * FROM stg_warehouses
UNION ALL
SELECT -1, -1, 'UNKNOWN', 'Unknown warehouse', 0
