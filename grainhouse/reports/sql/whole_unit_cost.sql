-- The summed component costs of stock movements, per item and month.
-- uses: live_inventory
WITH components AS (
    SELECT company_key, item_code, warehouse_code, txn_timestamp, line_seq, cost_component_code, avg(unit_cost) AS cost
    FROM live_inventory
    WHERE item_code IS NOT NULL AND unit_cost IS NOT NULL AND txn_timestamp IS NOT NULL
    GROUP BY ALL
), moved AS (
    SELECT company_key, item_code, warehouse_code, txn_timestamp, line_seq, sum(cost) AS whole, count(*) AS parts
    FROM components GROUP BY ALL
)
SELECT company_key, item_code, date_trunc('month', txn_timestamp)::DATE AS month_start, count(*) AS movements,
       count(*) FILTER (parts > 1) AS split_movements, avg(whole) AS avg_whole_cost, min(whole) AS min_whole_cost,
       max(whole) AS max_whole_cost
FROM moved GROUP BY ALL
