-- Distinct feature rows with their defect type.
-- uses: contextual_features
WITH to_label_precision AS (
    SELECT * REPLACE (round(quantity::DECIMAL(38, 8), 3)::DOUBLE AS quantity,
                      round(unit_cost::DECIMAL(38, 8), 4)::DOUBLE AS unit_cost)
    FROM contextual_features
), distinct_rows AS (
    SELECT * FROM to_label_precision
    QUALIFY row_number() OVER (
        PARTITION BY company_key, item_code, warehouse_code, cost_component_code, txn_timestamp, line_seq, quantity,
                     unit_cost
        ORDER BY transaction_amount, unit_cost_z_by_item, unit_cost_ratio_to_item, quantity_z_by_item,
                 amount_per_unit, amount_z_by_item, hour_of_day, is_wip, item_txn_count) = 1
)
SELECT *, (
    SELECT coalesce(min(defect_type), 'CLEAN') FROM defect_labels l
    WHERE l.company_code IS NOT DISTINCT FROM t.company_key AND l.line_seq IS NOT DISTINCT FROM t.line_seq
      AND nullif(trim(l.item_code, ' '), '') IS NOT DISTINCT FROM t.item_code
      AND nullif(trim(l.warehouse_code, ' '), '') IS NOT DISTINCT FROM t.warehouse_code
      AND nullif(trim(l.cost_component_code, ' '), '') IS NOT DISTINCT FROM t.cost_component_code
      AND round(coalesce(l.quantity, 0)::DECIMAL(38, 8), 3)::DOUBLE = t.quantity
      AND round(coalesce(l.unit_cost, 0)::DECIMAL(38, 8), 4)::DOUBLE = t.unit_cost
) AS defect_type
FROM distinct_rows t
