-- The item master, trimmed.
SELECT nullif(trim(item_code, ' '), '') AS item_code, nullif(trim(description, ' '), '') AS item_description,
       nullif(trim(item_family, ' '), '') AS item_family,
       nullif(trim(unit_of_measure, ' '), '') AS unit_of_measure, standard_cost
FROM item_master
