-- Lead time statistics per company and service module.
-- uses: fct_work_order_lead_time, service_modules
SELECT company_key, service_module_code, count(*) AS order_count, count(*) FILTER (is_open = 1) AS open_orders,
       count(*) FILTER (is_closed = 1) AS closed_orders, count(*) FILTER (lead_time_days < 0) AS negative_lead_orders,
       avg(lead_time_days_clean) AS avg_lead_days, quantile_cont(lead_time_days_clean, 0.5) AS median_lead_days,
       quantile_cont(lead_time_days_clean, 0.9) AS p90_lead_days, max(lead_time_days_clean) AS max_lead_days
FROM fct_work_order_lead_time JOIN service_modules USING (service_module_key)
WHERE is_deleted = 0
GROUP BY ALL
