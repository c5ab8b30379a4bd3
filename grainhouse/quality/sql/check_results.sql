-- The results of all 70 checks.
-- uses: source_checks, dimension_checks, inventory_fact_checks, labour_fact_checks, work_order_fact_checks
-- uses: plausibility_checks
SELECT 'source_checks' AS suite, * FROM source_checks
UNION ALL SELECT 'dimension_checks', * FROM dimension_checks
UNION ALL SELECT 'inventory_fact_checks', * FROM inventory_fact_checks
UNION ALL SELECT 'labour_fact_checks', * FROM labour_fact_checks
UNION ALL SELECT 'work_order_fact_checks', * FROM work_order_fact_checks
UNION ALL
SELECT 'plausibility_checks',
       CASE WHEN check_name IN ('no_implausible_hours', 'seconds_converted') THEN 'fct_labour_hours'
            WHEN check_name = 'pct_null_when_unbooked' THEN 'fct_labour_hours_variance'
            ELSE 'fct_inventory_transaction_cost' END,
       NULL, *
FROM plausibility_checks
