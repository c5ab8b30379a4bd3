-- Inventory days judged against the four weeks before them.
-- uses: daily_volume_series
SELECT *, (row_count - expected) / sqrt(greatest(expected, 1)) AS poisson_residual,
       abs(poisson_residual) >= 5 AS is_anomaly,
       CASE WHEN poisson_residual <= -5 THEN 'DROP' WHEN poisson_residual >= 5 THEN 'SPIKE' ELSE 'normal' END
           AS direction
FROM (
    SELECT company_key, day AS txn_date, row_count, median(row_count) OVER earlier AS expected
    FROM daily_volume_series
    WHERE feed = 'inventory'
    WINDOW earlier AS (PARTITION BY company_key ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier >= 9
)
