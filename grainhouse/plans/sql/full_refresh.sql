-- The headline figures of a complete run.
-- uses: raw_landing, warehouse_build, quality_suite, labelled_transactions, volume_monitor
SELECT (SELECT rows_loaded FROM raw_landing WHERE table_name = 'TOTAL') AS source_rows,
       (SELECT count(*) FROM defect_labels) AS label_rows,
       (SELECT sum(row_count)::BIGINT FROM warehouse_build WHERE model LIKE 'dim%') AS dimension_rows,
       (SELECT sum(row_count)::BIGINT FROM warehouse_build WHERE model LIKE 'fct%') AS fact_rows,
       passed AS checks_passed, warned AS checks_warned, errored AS checks_errored,
       (SELECT count(*) FROM labelled_transactions) AS rows_scored,
       (SELECT count(*) FROM volume_monitor) AS company_days,
       (SELECT count(*) FROM volume_monitor WHERE is_anomaly) AS volume_flags,
       (SELECT max(ratio) FROM (SELECT sum(work_hours_as_sourced) / sum(work_hours) AS ratio
                                FROM fct_labour_hours WHERE is_deleted = 0 GROUP BY company_key))
           AS worst_unit_overstatement
FROM quality_suite
WHERE suite = 'TOTAL'
