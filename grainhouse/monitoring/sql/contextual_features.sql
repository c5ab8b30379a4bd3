-- Live inventory rows described relative to their item.
-- uses: item_baselines
SELECT company_key, item_code, warehouse_code, cost_component_code, txn_timestamp, line_seq,
       coalesce(t.quantity, 0) AS quantity, coalesce(t.unit_cost, 0) AS unit_cost,
       coalesce(total_amount, 0) AS transaction_amount,
       coalesce(if(row_count >= 20, (t.unit_cost - unit_cost_median) / nullif(1.4826 * unit_cost_mad, 0), 0), 0)
           AS unit_cost_z_by_item,
       coalesce(if(unit_cost_median > 0, t.unit_cost / unit_cost_median, 1), 0) AS unit_cost_ratio_to_item,
       coalesce(if(row_count >= 20, (t.quantity - quantity_median) / nullif(1.4826 * quantity_mad, 0), 0), 0)
           AS quantity_z_by_item,
       coalesce(if(t.quantity > 0, total_amount / t.quantity, 0), 0) AS amount_per_unit,
       coalesce(if(row_count >= 20,
                   (total_amount - transaction_amount_median) / nullif(1.4826 * transaction_amount_mad, 0), 0), 0)
           AS amount_z_by_item,
       coalesce(hour(txn_timestamp), 0)::INT AS hour_of_day, coalesce(is_wip, 0) AS is_wip,
       coalesce(row_count, 0) AS item_txn_count
FROM live_inventory t LEFT JOIN item_baselines USING (item_code)
