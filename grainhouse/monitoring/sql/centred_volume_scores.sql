-- Every feed's days judged against the four weeks around them.
-- uses: daily_volume_series
SELECT *, (row_count - expected) / sqrt(greatest(expected, 1)) AS poisson_residual,
       CASE WHEN poisson_residual <= -5 THEN 'DROP' WHEN poisson_residual >= 5 THEN 'SPIKE' ELSE 'normal' END
           AS direction
FROM (
    SELECT *, median(row_count) OVER (
        PARTITION BY feed, company_key ORDER BY day ROWS BETWEEN 14 PRECEDING AND 13 FOLLOWING) AS expected
    FROM daily_volume_series
    QUALIFY count(*) OVER (PARTITION BY feed, company_key) >= 9
)
