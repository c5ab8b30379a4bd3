-- The company master, trimmed.
SELECT company_code AS company_key, nullif(trim(company_name, ' '), '') AS company_name,
       nullif(trim(short_code, ' '), '') AS company_short_code,
       nullif(trim(source_system, ' '), '') AS source_system, stores_utc,
       nullif(trim(local_timezone, ' '), '') AS local_timezone, is_manufacturing
FROM company_master
