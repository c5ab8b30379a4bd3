-- What was known of each company on the mornings of three nights.
-- uses: stg_inventory_cost_txn
WITH nights(night, through) AS (
    VALUES (DATE '2025-01-30', DATE '2025-01-30'), (DATE '2025-01-31', DATE '2025-01-31'),
           (DATE '2025-02-01', DATE '9999-12-31')
), known AS (
    SELECT night, company_key, extract_date, total_amount, if(is_deleted = 0, txn_timestamp::DATE, NULL) AS live_date
    FROM nights JOIN stg_inventory_cost_txn ON extract_date <= through
    UNION ALL SELECT night, company_code, NULL, NULL, NULL FROM nights, company_master
), earlier_days AS (
    SELECT night, company_key, count(*) FILTER (live_date = night - back::INT) AS row_count
    FROM known, range(2, 30) days(back)
    GROUP BY night, company_key, back
), totals AS (
    SELECT night, company_key, count(*) FILTER (extract_date >= night) AS rows_loaded, count(extract_date) AS fact_rows,
           count(*) FILTER (live_date = night - 1) AS day_rows,
           coalesce(sum(total_amount) FILTER (last_day(live_date) = last_day(night - 1)), 0) AS month_spend,
           night - max(live_date) FILTER (live_date <= night) AS days_behind
    FROM known
    GROUP BY night, company_key
)
SELECT night, company_key, rows_loaded, fact_rows, day_rows, expected,
       CASE WHEN abs(day_rows - expected) / sqrt(greatest(expected, 1)) < 5 THEN 'normal'
            WHEN day_rows < expected THEN 'DROP' ELSE 'SPIKE' END AS direction,
       month_spend,
       CASE WHEN days_behind >= 3 THEN 'STALE' WHEN days_behind < 3 THEN 'FRESH' ELSE 'NO_DATA' END AS freshness
FROM (
    SELECT *, (SELECT median(row_count) FROM earlier_days e
               WHERE e.night = t.night AND e.company_key IS NOT DISTINCT FROM t.company_key) AS expected
    FROM totals t
)
