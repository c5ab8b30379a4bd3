-- Inventory days judged against the four weeks around them.
-- uses: centred_volume_scores, stg_companies
SELECT company_key, company_name, day AS txn_date, row_count, expected, poisson_residual,
       (row_count - expected) / coalesce(nullif(1.4826 * median(abs(row_count - expected)) OVER nearby, 0), 1)
           AS robust_z,
       direction <> 'normal' AS is_anomaly, direction
FROM centred_volume_scores JOIN stg_companies USING (company_key)
WHERE feed = 'inventory'
WINDOW nearby AS (PARTITION BY company_key ORDER BY day ROWS BETWEEN 14 PRECEDING AND 13 FOLLOWING)
