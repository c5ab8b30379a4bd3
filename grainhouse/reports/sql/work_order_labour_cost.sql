-- The service labour booked on each live work order.
-- uses: fct_work_order_lead_time, fct_labour_hours
SELECT company_key, order_no, completed_at, estimated_value, booked.*,
       labour_cost / nullif(estimated_value, 0) AS cost_to_estimate
FROM fct_work_order_lead_time o, LATERAL (
    SELECT count(*) AS bookings, count(*) FILTER (b.booked_date_key > o.completed_date_key) AS bookings_after_completion,
           sum(work_hours) AS work_hours, sum(labour_cost) AS labour_cost
    FROM fct_labour_hours b
    WHERE b.is_deleted = 0 AND b.service_module_key NOT IN (3, 4)
      AND b.company_key = o.company_key AND b.order_no = o.order_no
) booked
WHERE is_deleted = 0
