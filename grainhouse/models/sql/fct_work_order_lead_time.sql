-- Every work order. A rank stands in for the hashed key.
-- uses: stg_work_orders
SELECT dense_rank() OVER (ORDER BY company_key, order_no) AS work_order_key, company_key,
       if(service_module_key BETWEEN 1 AND 4, service_module_key, -1) AS service_module_key,
       strftime(ordered_at, '%Y%m%d')::INT AS ordered_date_key,
       strftime(completed_at, '%Y%m%d')::INT AS completed_date_key,
       order_no, customer_code, order_status, ordered_at, completed_at, estimated_value, lead_time_days,
       if(lead_time_days >= 0, lead_time_days, NULL) AS lead_time_days_clean,
       is_closed, is_lead_time_plausible, is_deleted, (completed_at IS NULL)::INT AS is_open
FROM stg_work_orders
