-- Every state of every item: its master row, then the last change of each instant.
-- uses: distinct_items
SELECT *, NULL::BIGINT AS change_id, NULL::TIMESTAMP AS changed_at FROM distinct_items
UNION ALL
SELECT nullif(trim(item_code, ' '), '') AS item_code, nullif(trim(description, ' '), '') AS item_description,
       nullif(trim(item_family, ' '), '') AS item_family,
       nullif(trim(unit_of_measure, ' '), '') AS unit_of_measure, standard_cost, change_id, changed_at
FROM item_master_changes c
WHERE trim(c.item_code, ' ') <> ''
QUALIFY row_number() OVER (PARTITION BY trim(c.item_code, ' '), changed_at ORDER BY change_id DESC) = 1
