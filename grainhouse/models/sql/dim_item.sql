-- Items and the unknown member. A rank stands in for the hashed key.
-- uses: stg_items
SELECT dense_rank() OVER (ORDER BY item_code) AS item_key, * FROM stg_items
UNION ALL
SELECT -1, 'UNKNOWN', 'Unknown item', 'UNKNOWN', 'EA', 0
