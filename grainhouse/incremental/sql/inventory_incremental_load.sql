-- The inventory fact with the load that each row belongs to.
-- uses: keyed_inventory
SELECT * EXCLUDE (extract_date),
       1 + (extract_date > DATE '2024-11-30')::INT + (extract_date > DATE '2024-12-31')::INT AS load_no
FROM keyed_inventory
