-- The checks on the dimensions.
-- uses: dim_company, service_modules, dim_item, dim_warehouse, dim_cost_component, dim_date
WITH counted(model, column_name, check_name, failures) AS (
    SELECT 'dim_company', 'company_key', 'not_null', count(*) - count(company_key)
    FROM dim_company
    UNION ALL
    SELECT 'dim_company', 'company_key', 'unique', count(company_key)
    FROM (SELECT company_key FROM dim_company GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_service_module', 'service_module_key', 'not_null', count(*) - count(service_module_key)
    FROM service_modules
    UNION ALL
    SELECT 'dim_service_module', 'service_module_key', 'unique', count(service_module_key)
    FROM (SELECT service_module_key FROM service_modules GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_item', 'item_key', 'not_null', count(*) - count(item_key)
    FROM dim_item
    UNION ALL
    SELECT 'dim_item', 'item_key', 'unique', count(item_key)
    FROM (SELECT item_key FROM dim_item GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_item', 'item_code', 'not_null', count(*) - count(item_code)
    FROM dim_item
    UNION ALL
    SELECT 'dim_item', 'item_code', 'unique', count(item_code)
    FROM (SELECT item_code FROM dim_item GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_warehouse', 'warehouse_key', 'not_null', count(*) - count(warehouse_key)
    FROM dim_warehouse
    UNION ALL
    SELECT 'dim_warehouse', 'warehouse_key', 'unique', count(warehouse_key)
    FROM (SELECT warehouse_key FROM dim_warehouse GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_cost_component', 'cost_component_key', 'not_null', count(*) - count(cost_component_key)
    FROM dim_cost_component
    UNION ALL
    SELECT 'dim_cost_component', 'cost_component_key', 'unique', count(cost_component_key)
    FROM (SELECT cost_component_key FROM dim_cost_component GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_date', 'date_key', 'not_null', count(*) - count(date_key)
    FROM dim_date
    UNION ALL
    SELECT 'dim_date', 'date_key', 'unique', count(date_key)
    FROM (SELECT date_key FROM dim_date GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_date', 'calendar_date', 'not_null', count(*) - count(calendar_date)
    FROM dim_date
    UNION ALL
    SELECT 'dim_date', 'calendar_date', 'unique', count(calendar_date)
    FROM (SELECT calendar_date FROM dim_date GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_company', 'stores_utc', 'not_null', count(*) - count(stores_utc)
    FROM dim_company
    UNION ALL
    SELECT 'dim_company', 'stores_utc', 'accepted_values', count(DISTINCT stores_utc)
    FROM dim_company WHERE stores_utc NOT IN (0, 1)
    UNION ALL
    SELECT 'dim_service_module', 'service_module_code', 'not_null', count(*) - count(service_module_code)
    FROM service_modules
    UNION ALL
    SELECT 'dim_service_module', 'service_module_code', 'accepted_values', count(DISTINCT service_module_code)
    FROM service_modules
    WHERE service_module_code NOT IN ('FIELD_SERVICE', 'DEPOT_REPAIR', 'MANUFACTURING', 'GENERAL_LEAVE', 'UNKNOWN')
)
SELECT *, if(failures = 0, 'PASS', 'ERROR') AS status FROM counted
