-- The anomalous company-days, numbered.
-- uses: volume_monitor
SELECT row_number() OVER (ORDER BY txn_date, company_key) AS alert_no, * EXCLUDE (is_anomaly),
       row_count = 0 AS is_zero_day, row_count / nullif(expected, 0) AS volume_ratio
FROM volume_monitor
WHERE is_anomaly
