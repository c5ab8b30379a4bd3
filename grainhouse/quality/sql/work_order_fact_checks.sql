-- The checks on the work order fact.
-- uses: fct_work_order_lead_time, dim_company, service_modules
WITH counted(model, column_name, check_name, failures) AS (
    SELECT 'fct_work_order_lead_time', 'work_order_key', 'not_null', count(*) - count(work_order_key)
    FROM fct_work_order_lead_time
    UNION ALL
    SELECT 'fct_work_order_lead_time', 'work_order_key', 'unique', count(work_order_key)
    FROM (SELECT work_order_key FROM fct_work_order_lead_time GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'fct_work_order_lead_time', 'company_key', 'not_null', count(*) - count(company_key)
    FROM fct_work_order_lead_time
    UNION ALL
    SELECT 'fct_work_order_lead_time', 'company_key', 'relationships', count(f.company_key)
    FROM fct_work_order_lead_time f ANTI JOIN dim_company d ON d.company_key = f.company_key
    UNION ALL
    SELECT 'fct_work_order_lead_time', 'service_module_key', 'not_null', count(*) - count(service_module_key)
    FROM fct_work_order_lead_time
    UNION ALL
    SELECT 'fct_work_order_lead_time', 'service_module_key', 'relationships', count(f.service_module_key)
    FROM fct_work_order_lead_time f ANTI JOIN service_modules d ON d.service_module_key = f.service_module_key
    UNION ALL
    SELECT 'fct_work_order_lead_time', 'is_lead_time_plausible', 'accepted_values', count(DISTINCT is_lead_time_plausible)
    FROM fct_work_order_lead_time WHERE is_lead_time_plausible NOT IN (0, 1)
)
SELECT *, if(failures = 0, 'PASS', 'ERROR') AS status FROM counted
