-- Bookings of the older systems in the shape of the newer one.
SELECT co AS company_key, nullif(trim(emp_id, ' '), '') AS employee_code, work_date::TIMESTAMP AS booked_at,
       CASE upper(trim(job_type, ' ')) WHEN 'SERVICE' THEN 1 WHEN 'WORKSHOP' THEN 2 WHEN 'LEAVE' THEN 4 ELSE -1 END
           AS service_module_key,
       nullif(trim(job_ref, ' '), '') AS order_no, NULL::INT AS operation_seq, NULL::VARCHAR AS work_centre_code,
       hours_worked AS work_hours, 'HR (assumed, no unit column in source)' AS source_hours_unit,
       hours_worked AS work_hours_as_sourced, rate AS hourly_rate, 0 AS is_deleted, 'LEGACY' AS source_system
FROM time_entries_legacy
WHERE hours_worked > 0
