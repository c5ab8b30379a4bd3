-- Rows flagged by the quantity rule or the global price rule.
-- uses: live_inventory
SELECT *, (quantity > 1000000)::INT AS by_quantity, (unit_cost > price_threshold)::INT AS by_price
FROM (
    SELECT company_key, item_code, warehouse_code, cost_component_code, txn_timestamp, line_seq,
           coalesce(quantity, 0) AS quantity, coalesce(unit_cost, 0) AS unit_cost,
           (SELECT quantile_cont(coalesce(unit_cost, 0), 0.999) FROM live_inventory) AS price_threshold
    FROM live_inventory
)
WHERE by_quantity = 1 OR by_price = 1
