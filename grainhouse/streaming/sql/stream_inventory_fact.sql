-- The streamed fact once all extracts have arrived.
-- uses: keyed_inventory
SELECT * FROM keyed_inventory
