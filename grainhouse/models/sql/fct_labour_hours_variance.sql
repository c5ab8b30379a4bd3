-- Every operation in scope against its bookings. A rank stands in for the hashed key.
-- uses: stg_production_operations, fct_labour_hours
SELECT dense_rank() OVER (ORDER BY company_key, production_order, operation_seq) AS labour_variance_key,
       company_key, strftime(ordered_at, '%Y%m%d')::INT AS ordered_date_key, production_order, operation_seq,
       work_centre_code, operation_status, planned_hours, planned_amount, hours AS actual_hours,
       cost AS actual_amount, n AS booking_count, (n > 0)::INT AS has_actual_booking,
       round((hours - planned_hours)::DECIMAL(38, 8), 4)::DOUBLE AS hours_variance,
       round((cost - planned_amount)::DECIMAL(38, 8), 2)::DOUBLE AS amount_variance,
       if(n = 0, NULL, round((100 * (hours - planned_hours) / planned_hours)::DECIMAL(38, 8), 4)::DOUBLE)
           AS hours_variance_pct,
       if(n = 0, NULL, round((100 * (cost - planned_amount) / nullif(planned_amount, 0))::DECIMAL(38, 8), 4)::DOUBLE)
           AS amount_variance_pct,
       (n > 0)::INT AS is_variance_reliable
FROM stg_production_operations p, LATERAL (
    SELECT coalesce(sum(work_hours), 0) AS hours, coalesce(sum(labour_cost), 0) AS cost, count(*) AS n
    FROM fct_labour_hours b
    WHERE b.service_module_key = 3 AND b.is_deleted = 0 AND b.company_key = p.company_key
      AND b.order_no = p.production_order AND b.operation_seq = p.operation_seq
)
