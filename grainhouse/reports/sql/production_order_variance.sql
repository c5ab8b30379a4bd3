-- The variance fact summed per production order.
-- uses: fct_labour_hours_variance
SELECT *, round((100 * (actual_hours - booked_planned_hours) / booked_planned_hours)::DECIMAL(38, 8), 4)::DOUBLE
              AS hours_variance_pct
FROM (
    SELECT company_key, production_order, count(*) AS operations,
           count(*) FILTER (has_actual_booking = 1) AS booked_operations, sum(planned_hours) AS planned_hours,
           sum(planned_hours) FILTER (has_actual_booking = 1) AS booked_planned_hours,
           sum(actual_hours) AS actual_hours, sum(planned_amount) AS planned_amount, sum(actual_amount) AS actual_amount
    FROM fct_labour_hours_variance GROUP BY ALL
)
