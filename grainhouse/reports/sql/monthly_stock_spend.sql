-- Stock spend per company and month.
-- uses: live_inventory, stg_companies
WITH monthly AS (
    SELECT company_key, date_trunc('month', txn_timestamp)::DATE AS month_start, count(*) AS txn_count,
           sum(total_amount) AS spend
    FROM live_inventory GROUP BY ALL
)
SELECT m.company_key, if(c.company_key IS NULL, 'Unknown', c.company_name) AS company_name, m.month_start,
       m.txn_count, m.spend, sum(m.spend) OVER (PARTITION BY m.month_start) AS group_spend, p.spend AS previous_spend
FROM monthly m
LEFT JOIN stg_companies c ON c.company_key = m.company_key
LEFT JOIN monthly p
    ON p.company_key IS NOT DISTINCT FROM m.company_key AND p.month_start + INTERVAL 1 MONTH = m.month_start
