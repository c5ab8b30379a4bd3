-- Each item's latest state. A rank stands in for the hashed key.
-- uses: item_saves
SELECT dense_rank() OVER (ORDER BY item_code) AS item_key,
       * RENAME (change_id AS last_change_id, changed_at AS last_changed_at)
FROM item_saves
QUALIFY row_number() OVER (PARTITION BY item_code ORDER BY changed_at DESC NULLS LAST) = 1
