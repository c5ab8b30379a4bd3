-- The raw rows that staging drops, with the reason.
WITH candidates(source_table, company_key, stored_order, hours, in_scope) AS (
    SELECT 'time_entries_modern', company_code, order_no, work_hours, true FROM time_entries_modern
    UNION ALL SELECT 'time_entries_legacy', co, job_ref, hours_worked, true FROM time_entries_legacy
    UNION ALL SELECT 'production_operations', company_code, production_order, planned_hours,
                     coalesce(operation_status IN (7, 8), false) FROM production_operations
)
SELECT source_table, company_key, nullif(trim(stored_order, ' '), '') AS order_no, hours,
       CASE WHEN NOT in_scope THEN 'STATUS_OUT_OF_SCOPE' WHEN hours IS NULL THEN 'NULL_HOURS'
            WHEN hours <= 0 THEN 'NON_POSITIVE_HOURS' END AS reason
FROM candidates
WHERE reason IS NOT NULL
