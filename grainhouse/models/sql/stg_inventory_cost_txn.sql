-- Inventory rows with trimmed codes, in reporting time.
SELECT company_code AS company_key, nullif(trim(item_code, ' '), '') AS item_code,
       nullif(trim(warehouse_code, ' '), '') AS warehouse_code,
       nullif(trim(cost_component_code, ' '), '') AS cost_component_code,
       CASE WHEN wall_time::DATE > DATE '1970-01-02' THEN wall_time END AS txn_timestamp,
       line_seq, quantity, unit_cost, total_amount, is_wip, is_deleted,
       if(quantity > 1000000, 0, 1) AS is_quantity_reliable, extract_date
FROM (
    SELECT *, if(stores_utc = 1, txn_timestamp AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Oslo', txn_timestamp) AS wall_time
    FROM inventory_cost_txn LEFT JOIN company_master USING (company_code)
)
