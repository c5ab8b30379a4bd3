-- Manufacturing bookings that match no operation in scope.
-- uses: fct_labour_hours, stg_production_operations
SELECT company_key, order_no, operation_seq,
       CASE WHEN company_key IS NULL OR order_no IS NULL OR operation_seq IS NULL THEN 'INCOMPLETE_KEY'
            WHEN EXISTS (FROM production_operations o
                         WHERE o.company_code = b.company_key AND trim(o.production_order, ' ') = b.order_no
                           AND o.operation_seq = b.operation_seq) THEN 'OUT_OF_SCOPE'
            ELSE 'NOT_PLANNED' END AS reason,
       bookings, work_hours, labour_cost
FROM (
    SELECT company_key, order_no, operation_seq, count(*) AS bookings, sum(work_hours) AS work_hours,
           sum(labour_cost) AS labour_cost
    FROM fct_labour_hours WHERE service_module_key = 3 AND is_deleted = 0 GROUP BY ALL
) b
ANTI JOIN stg_production_operations p
    ON p.company_key = b.company_key AND p.production_order = b.order_no AND p.operation_seq = b.operation_seq
