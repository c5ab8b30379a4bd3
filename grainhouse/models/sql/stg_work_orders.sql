-- Work orders in reporting time, with their lead time.
SELECT company_code AS company_key, nullif(trim(order_no, ' '), '') AS order_no,
       CASE WHEN raised::DATE > DATE '1970-01-02' THEN raised END AS ordered_at,
       CASE WHEN done::DATE > DATE '1970-01-02' THEN done END AS completed_at,
       order_status, service_module_key, nullif(trim(customer_code, ' '), '') AS customer_code,
       estimated_value, is_deleted, (ordered_at IS NOT NULL AND completed_at IS NOT NULL)::INT AS is_closed,
       completed_at::DATE - ordered_at::DATE AS lead_time_days,
       if(lead_time_days >= 0, 1, 0) AS is_lead_time_plausible
FROM (
    SELECT *,
           if(stores_utc = 1, order_timestamp AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Oslo', order_timestamp) AS raised,
           if(stores_utc = 1, completion_timestamp AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Oslo', completion_timestamp)
               AS done
    FROM work_orders LEFT JOIN company_master USING (company_code)
)
