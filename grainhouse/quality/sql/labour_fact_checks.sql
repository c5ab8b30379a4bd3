-- The checks on the labour hours and variance facts.
-- uses: fct_labour_hours_variance, dim_company, dim_date, service_modules
WITH counted(model, column_name, check_name, failures) AS (
    SELECT 'fct_labour_hours', 'labour_hours_key', 'not_null', count(*) - count(labour_hours_key)
    FROM fct_labour_hours
    UNION ALL
    SELECT 'fct_labour_hours', 'company_key', 'not_null', count(*) - count(company_key)
    FROM fct_labour_hours
    UNION ALL
    SELECT 'fct_labour_hours', 'company_key', 'relationships', count(f.company_key)
    FROM fct_labour_hours f ANTI JOIN dim_company d ON d.company_key = f.company_key
    UNION ALL
    SELECT 'fct_labour_hours', 'service_module_key', 'not_null', count(*) - count(service_module_key)
    FROM fct_labour_hours
    UNION ALL
    SELECT 'fct_labour_hours', 'service_module_key', 'relationships', count(f.service_module_key)
    FROM fct_labour_hours f ANTI JOIN service_modules d ON d.service_module_key = f.service_module_key
    UNION ALL
    SELECT 'fct_labour_hours', 'work_hours', 'not_null', count(*) - count(work_hours)
    FROM fct_labour_hours
    UNION ALL
    SELECT 'fct_labour_hours', 'booked_date_key', 'relationships', count(f.booked_date_key)
    FROM fct_labour_hours f ANTI JOIN dim_date d ON d.date_key = f.booked_date_key
    UNION ALL
    SELECT 'fct_labour_hours', 'source_system', 'accepted_values', count(DISTINCT source_system)
    FROM fct_labour_hours WHERE source_system NOT IN ('MODERN_ERP', 'LEGACY')
    UNION ALL
    SELECT 'fct_labour_hours', 'has_time_of_day', 'accepted_values', count(DISTINCT has_time_of_day)
    FROM fct_labour_hours WHERE has_time_of_day NOT IN (0, 1)
    UNION ALL
    SELECT 'fct_labour_hours_variance', 'labour_variance_key', 'not_null', count(*) - count(labour_variance_key)
    FROM fct_labour_hours_variance
    UNION ALL
    SELECT 'fct_labour_hours_variance', 'labour_variance_key', 'unique', count(labour_variance_key)
    FROM (SELECT labour_variance_key FROM fct_labour_hours_variance GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'fct_labour_hours_variance', 'company_key', 'not_null', count(*) - count(company_key)
    FROM fct_labour_hours_variance
    UNION ALL
    SELECT 'fct_labour_hours_variance', 'company_key', 'relationships', count(f.company_key)
    FROM fct_labour_hours_variance f ANTI JOIN dim_company d ON d.company_key = f.company_key
    UNION ALL
    SELECT 'fct_labour_hours_variance', 'planned_hours', 'not_null', count(*) - count(planned_hours)
    FROM fct_labour_hours_variance
    UNION ALL
    SELECT 'fct_labour_hours_variance', 'planned_hours', 'accepted_range', count(*)
    FROM fct_labour_hours_variance WHERE planned_hours <= 0
    UNION ALL
    SELECT 'fct_labour_hours_variance', 'has_actual_booking', 'accepted_values', count(DISTINCT has_actual_booking)
    FROM fct_labour_hours_variance WHERE has_actual_booking NOT IN (0, 1)
    UNION ALL
    SELECT 'fct_labour_hours_variance', 'is_variance_reliable', 'accepted_values', count(DISTINCT is_variance_reliable)
    FROM fct_labour_hours_variance WHERE is_variance_reliable NOT IN (0, 1)
    UNION ALL
    SELECT 'fct_labour_hours_variance', 'grain', 'unique_combination', count(*)
    FROM (SELECT company_key, production_order, operation_seq
          FROM fct_labour_hours_variance GROUP BY ALL HAVING count(*) > 1)
)
SELECT *, if(failures = 0, 'PASS', 'ERROR') AS status FROM counted
