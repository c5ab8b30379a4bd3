-- Employee-days with over 24 booked hours.
-- uses: fct_labour_hours
SELECT company_key, employee_code, booked_at::DATE AS booked_date,
       round(sum(work_hours)::DECIMAL(38, 8), 4)::DOUBLE AS total_hours, count(*) AS bookings,
       max(work_hours) AS longest_booking, count(*) FILTER (work_hours > 24) AS bookings_over_24,
       count(*) FILTER (was_unit_converted = 1) AS converted_bookings
FROM fct_labour_hours
WHERE is_deleted = 0 AND employee_code IS NOT NULL AND booked_date_key IS NOT NULL
GROUP BY ALL
HAVING total_hours > 24
