-- Rows far from the price baseline of the extracts through 2024-09-30.
-- uses: live_inventory
SELECT company_key, item_code, warehouse_code, cost_component_code, txn_timestamp, line_seq, extract_date, unit_cost,
       median_cost, (unit_cost - median_cost) / nullif(1.4826 * deviation, 0) AS price_z
FROM live_inventory
JOIN (
    SELECT item_code, median(unit_cost) AS median_cost, mad(unit_cost) AS deviation
    FROM live_inventory WHERE extract_date <= DATE '2024-09-30'
    GROUP BY item_code HAVING count(unit_cost) >= 20
) USING (item_code)
WHERE abs(price_z) >= 5 OR (deviation = 0 AND median_cost > 0 AND unit_cost >= 2 * median_cost)
