-- Released and complete operations that have planned hours.
SELECT company_code AS company_key, nullif(trim(production_order, ' '), '') AS production_order, operation_seq,
       nullif(trim(work_centre_code, ' '), '') AS work_centre_code, operation_status,
       planned_hours, planned_rate, planned_amount,
       CASE WHEN order_timestamp::DATE > DATE '1970-01-02' THEN order_timestamp END AS ordered_at
FROM production_operations
WHERE operation_status IN (7, 8) AND planned_hours > 0
