-- Labour and orders for every day and module, and for no day.
-- uses: dim_date, service_modules, fct_labour_hours, fct_work_order_lead_time
WITH events(day, module, kind, work_hours, labour_cost) AS (
    SELECT booked_date_key, service_module_key, 'booked', work_hours, labour_cost FROM fct_labour_hours WHERE is_deleted = 0
    UNION ALL
    SELECT ordered_date_key, service_module_key, 'raised', 0, 0 FROM fct_work_order_lead_time WHERE is_deleted = 0
    UNION ALL
    SELECT completed_date_key, service_module_key, 'completed', 0, 0 FROM fct_work_order_lead_time
    WHERE is_deleted = 0 AND is_open = 0
), cells AS (
    FROM (FROM dim_date UNION ALL BY NAME SELECT NULL::INT AS date_key), service_modules
)
SELECT cells.*, count(*) FILTER (kind = 'booked') AS bookings, coalesce(sum(work_hours), 0) AS work_hours,
       coalesce(sum(labour_cost), 0) AS labour_cost, count(*) FILTER (kind = 'raised') AS orders_raised,
       count(*) FILTER (kind = 'completed') AS orders_completed
FROM cells LEFT JOIN events
  ON module = service_module_key AND if(day BETWEEN 20220101 AND 20261231, day, 0) = coalesce(date_key, 0)
GROUP BY ALL
