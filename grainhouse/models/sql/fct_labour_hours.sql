-- Every booking. A rank stands in for the hashed key.
-- uses: int_time_entries_unioned
SELECT dense_rank() OVER (ORDER BY company_key, employee_code, booked_at, order_no, e.service_module_key)
           AS labour_hours_key,
       company_key, if(e.service_module_key BETWEEN 1 AND 4, e.service_module_key, -1) AS service_module_key,
       CASE WHEN booked_at::DATE > DATE '1970-01-02' THEN strftime(booked_at, '%Y%m%d')::INT END AS booked_date_key,
       employee_code, order_no, operation_seq, work_centre_code, booked_at, work_hours, hourly_rate, labour_cost,
       (e.service_module_key IS DISTINCT FROM 4)::INT AS is_productive, source_system, source_hours_unit,
       work_hours_as_sourced, if(source_hours_unit = 'SEC', 1, 0) AS was_unit_converted, has_time_of_day, is_deleted
FROM int_time_entries_unioned e
