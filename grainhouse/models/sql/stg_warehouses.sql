-- The warehouse master, trimmed.
SELECT company_code AS company_key, nullif(trim(warehouse_code, ' '), '') AS warehouse_code,
       nullif(trim(description, ' '), '') AS warehouse_description, is_wip
FROM warehouse_master
