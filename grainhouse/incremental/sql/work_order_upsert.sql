-- The winning version of each work order.
-- uses: fct_work_order_lead_time
SELECT company_key, order_no, ordered_at, completed_at, order_status, estimated_value, lead_time_days, is_open,
       is_deleted
FROM fct_work_order_lead_time
WHERE company_key IS NOT NULL AND order_no IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY company_key, order_no
    ORDER BY completed_at DESC NULLS LAST, is_deleted DESC NULLS LAST, order_status DESC NULLS LAST,
             ordered_at DESC NULLS LAST, estimated_value DESC NULLS LAST) = 1
