-- Naive and correct totals for four source defects.
-- uses: fct_inventory_transaction_cost, fct_work_order_lead_time, fct_labour_hours_variance
SELECT *
FROM (
    SELECT count(*) AS sec_bookings, sum(work_hours_as_sourced) AS sec_hours_as_sourced,
           sum(work_hours) AS sec_hours_converted, sec_hours_as_sourced / sec_hours_converted AS sec_overstatement
    FROM fct_labour_hours WHERE was_unit_converted = 1
) POSITIONAL JOIN (
    SELECT count(*) FILTER (is_quantity_reliable = 0) AS corrupt_quantity_rows, sum(transaction_amount) AS source_amount,
           sum(amount_if_recomputed) AS recomputed_amount,
           recomputed_amount / nullif(source_amount, 0) AS recompute_inflation
    FROM fct_inventory_transaction_cost
) POSITIONAL JOIN (
    SELECT count(*) AS planned_operations, count(*) FILTER (booking_count = 0) AS unbooked_operations,
           avg(hours_variance_pct) AS avg_variance_pct, avg(coalesce(hours_variance_pct, -100)) AS naive_avg_variance_pct,
           abs(avg_variance_pct - naive_avg_variance_pct) AS variance_distortion
    FROM fct_labour_hours_variance
) POSITIONAL JOIN (
    SELECT count(*) AS closed_orders, count(*) FILTER (lead_time_days < 0) AS negative_lead_orders,
           min(lead_time_days) AS worst_lead_days, avg(lead_time_days) AS avg_lead_days,
           avg(lead_time_days_clean) AS avg_clean_lead_days
    FROM fct_work_order_lead_time WHERE is_closed = 1
)
