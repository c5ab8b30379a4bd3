-- Hours by module and the productive share, per company and month.
-- uses: fct_labour_hours
SELECT company_key, date_trunc('month', strptime(booked_date_key::VARCHAR, '%Y%m%d'))::DATE AS month_start,
       count(DISTINCT employee_code) AS employees,
       coalesce(sum(work_hours) FILTER (service_module_key = 1), 0) AS field_service_hours,
       coalesce(sum(work_hours) FILTER (service_module_key = 2), 0) AS depot_repair_hours,
       coalesce(sum(work_hours) FILTER (service_module_key = 3), 0) AS manufacturing_hours,
       coalesce(sum(work_hours) FILTER (service_module_key = 4), 0) AS leave_hours,
       coalesce(sum(work_hours) FILTER (service_module_key = -1), 0) AS unknown_hours,
       sum(work_hours) AS total_hours,
       100 * coalesce(sum(work_hours) FILTER (is_productive = 1), 0) / sum(work_hours) AS utilisation_pct,
       sum(labour_cost) AS labour_cost
FROM fct_labour_hours
WHERE is_deleted = 0
GROUP BY ALL
