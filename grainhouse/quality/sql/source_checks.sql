-- The checks on the raw extracts.
WITH counted(model, column_name, check_name, failures) AS (
    SELECT 'company_master', 'company_code', 'not_null', count(*) - count(company_code)
    FROM company_master
    UNION ALL
    SELECT 'company_master', 'company_code', 'unique', count(company_code)
    FROM (SELECT company_code FROM company_master GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'item_master', 'item_code', 'not_null', count(*) - count(item_code)
    FROM item_master
    UNION ALL
    SELECT 'item_master', 'item_code', 'unique', count(item_code)
    FROM (SELECT item_code FROM item_master GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'company_master', 'stores_utc', 'not_null', count(*) - count(stores_utc)
    FROM company_master
    UNION ALL
    SELECT 'company_master', 'stores_utc', 'accepted_values', count(DISTINCT stores_utc)
    FROM company_master WHERE stores_utc NOT IN (0, 1)
    UNION ALL
    SELECT 'time_entries_modern', 'hours_unit', 'accepted_values', count(DISTINCT hours_unit)
    FROM time_entries_modern WHERE hours_unit NOT IN ('HR', 'SEC')
)
SELECT *, if(failures = 0, 'PASS', 'ERROR') AS status FROM counted
