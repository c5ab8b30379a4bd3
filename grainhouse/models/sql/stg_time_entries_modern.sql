-- Bookings of the newer system, in hours and reporting time.
SELECT company_code AS company_key, nullif(trim(employee_code, ' '), '') AS employee_code,
       CASE WHEN wall_time::DATE > DATE '1970-01-02' THEN wall_time END AS booked_at, service_module_key,
       nullif(trim(order_no, ' '), '') AS order_no, operation_seq,
       nullif(trim(work_centre_code, ' '), '') AS work_centre_code,
       if(unit = 'SEC', t.work_hours / 3600, t.work_hours) AS work_hours, unit AS source_hours_unit,
       t.work_hours AS work_hours_as_sourced, hourly_rate, is_deleted, 'MODERN_ERP' AS source_system
FROM (
    SELECT *, upper(nullif(trim(hours_unit, ' '), '')) AS unit,
           if(stores_utc = 1, booking_timestamp AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Oslo', booking_timestamp)
               AS wall_time
    FROM time_entries_modern LEFT JOIN company_master USING (company_code)
) t
WHERE t.work_hours > 0
