-- Live inventory rows with the standard cost of their time and of today.
-- uses: live_inventory, dim_item_upsert
SELECT company_key, t.item_code, warehouse_code, cost_component_code, txn_timestamp, line_seq, unit_cost, total_amount,
       s.standard_cost AS standard_cost_then, latest.standard_cost AS standard_cost_now,
       unit_cost / nullif(s.standard_cost, 0) AS cost_ratio
FROM live_inventory t
ASOF LEFT JOIN (SELECT *, coalesce(changed_at, TIMESTAMP '0001-01-01') AS since FROM item_saves) s
    ON s.item_code = t.item_code AND s.since <= t.txn_timestamp
LEFT JOIN dim_item_upsert latest ON latest.item_code = t.item_code
