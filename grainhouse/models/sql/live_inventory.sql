-- The staged inventory rows that are not deleted.
-- uses: stg_inventory_cost_txn
SELECT * FROM stg_inventory_cost_txn WHERE is_deleted = 0
