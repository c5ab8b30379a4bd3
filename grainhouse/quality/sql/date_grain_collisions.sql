-- What a grain with the date for the timestamp would collapse.
-- uses: fct_inventory_transaction_cost
SELECT company_key, sum(n)::BIGINT AS fact_rows, count(*) FILTER (n > 1) AS collapsed_keys,
       coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS rows_in_collapsed_keys,
       sum(times - 1)::BIGINT AS distinct_transactions_lost
FROM (
    SELECT company_key, count(*) AS n, greatest(count(DISTINCT txn_timestamp), 1) AS times
    FROM fct_inventory_transaction_cost
    GROUP BY company_key, item_key, warehouse_key, cost_component_key, txn_date_key, line_seq
)
GROUP BY company_key
