-- Item codes that the master lacks, and whether a change has listed them since.
-- uses: fct_inventory_transaction_cost
SELECT source_item_code, count(*) AS row_count, sum(transaction_amount) AS amount, listed_at,
       count(*) FILTER (listed_at IS NULL) AS unresolved_rows
FROM fct_inventory_transaction_cost
LEFT JOIN (
    SELECT trim(item_code, ' ') AS source_item_code, min(changed_at) AS listed_at FROM item_master_changes GROUP BY ALL
) USING (source_item_code)
WHERE is_item_unresolved = 1
GROUP BY ALL
