-- Daily labour totals once all bookings have arrived.
-- uses: fct_labour_hours
SELECT company_key, booked_date_key, service_module_key, source_system, count(*) AS bookings,
       count(*) FILTER (was_unit_converted = 1) AS converted_bookings, sum(work_hours) AS work_hours,
       sum(labour_cost) AS labour_cost
FROM fct_labour_hours
WHERE is_deleted = 0
GROUP BY ALL
