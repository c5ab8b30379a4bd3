-- The sets of copies among all inventory rows.
SELECT company_code AS company_key, nullif(trim(item_code, ' '), '') AS item_code,
       nullif(trim(warehouse_code, ' '), '') AS warehouse_code,
       nullif(trim(cost_component_code, ' '), '') AS cost_component_code,
       txn_timestamp, line_seq, quantity, unit_cost, total_amount, is_wip, is_deleted, count(*) AS copies,
       min(extract_date) AS first_extract_date, max(extract_date) AS last_extract_date
FROM inventory_cost_txn
GROUP BY ALL
HAVING copies > 1
