-- The inventory cost fact.
-- uses: keyed_inventory
SELECT * EXCLUDE (extract_date) FROM keyed_inventory
