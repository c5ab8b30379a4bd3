-- Runs of anomalous days with one direction.
-- uses: volume_monitor
WITH turns AS (
    SELECT *, direction IS DISTINCT FROM lag(direction) OVER (PARTITION BY company_key ORDER BY txn_date) AS turned
    FROM volume_monitor
), runs AS (
    SELECT *, sum(turned::INT) OVER (PARTITION BY company_key ORDER BY txn_date) AS run FROM turns
)
SELECT company_key, min(txn_date) AS first_date, max(txn_date) AS last_date, direction, count(*) AS days,
       sum(row_count)::BIGINT AS row_count, sum(expected) AS expected_rows, sum(row_count - expected) AS row_gap,
       count(*) FILTER (row_count = 0) AS zero_days, max(abs(poisson_residual)) AS peak_residual
FROM runs
WHERE is_anomaly
GROUP BY company_key, direction, run
