-- Weekly manufacturing hours per work centre against its capacity.
-- uses: fct_labour_hours, stg_work_centres
SELECT company_key, work_centre_code, date_trunc('week', booked_at)::DATE AS week_start, count(*) AS bookings,
       sum(work_hours) AS booked_hours, max(capacity) AS capacity_hours,
       100 * sum(work_hours) / nullif(max(capacity), 0) AS load_pct, sum(work_hours) * max(rate) AS cost_at_centre_rate
FROM fct_labour_hours
LEFT JOIN (
    SELECT company_key, work_centre_code, max(capacity_hours_per_week) AS capacity, max(labour_rate) AS rate
    FROM stg_work_centres GROUP BY ALL
) USING (company_key, work_centre_code)
WHERE service_module_key = 3 AND is_deleted = 0 AND work_centre_code IS NOT NULL AND booked_at IS NOT NULL
GROUP BY ALL
