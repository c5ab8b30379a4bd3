-- One fact row for each set of raw rows that differ only in their extract or padding.
-- uses: keyed_inventory
WITH sets AS (
    SELECT company_code, nullif(trim(item_code, ' '), '') AS item, nullif(trim(warehouse_code, ' '), '') AS warehouse,
           nullif(trim(cost_component_code, ' '), '') AS component, txn_timestamp AS stored_time,
           if(stores_utc = 1, txn_timestamp AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Oslo', txn_timestamp) AS wall_time,
           line_seq, quantity, unit_cost, total_amount, is_wip, is_deleted,
           min(extract_date) AS extract_date, count(*) - 1 AS removed_copies
    FROM inventory_cost_txn LEFT JOIN company_master USING (company_code)
    GROUP BY ALL
)
SELECT f.*, extract_date, removed_copies, coalesce(removed_copies * total_amount, 0) AS removed_amount
FROM sets s JOIN (SELECT DISTINCT * EXCLUDE (extract_date) FROM keyed_inventory) f
  ON (company_code, item, warehouse, component, if(wall_time::DATE > DATE '1970-01-02', wall_time, NULL),
      s.line_seq, s.quantity, s.unit_cost, total_amount, s.is_wip, s.is_deleted)
     IS NOT DISTINCT FROM
     (company_key, source_item_code, source_warehouse_code, source_cost_component_code, txn_timestamp,
      f.line_seq, f.quantity, f.unit_cost, transaction_amount, f.is_wip, f.is_deleted)
