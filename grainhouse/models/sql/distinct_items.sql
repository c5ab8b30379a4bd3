-- One master row per trimmed item code: that with the smallest stored code.
SELECT nullif(trim(item_code, ' '), '') AS item_code, nullif(trim(description, ' '), '') AS item_description,
       nullif(trim(item_family, ' '), '') AS item_family,
       nullif(trim(unit_of_measure, ' '), '') AS unit_of_measure, standard_cost
FROM item_master m
WHERE trim(m.item_code, ' ') <> ''
QUALIFY row_number() OVER (PARTITION BY trim(m.item_code, ' ') ORDER BY m.item_code) = 1
