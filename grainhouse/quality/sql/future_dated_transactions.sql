-- Known companies with inventory rows over a day after 2025-02-01.
-- uses: stg_inventory_cost_txn, stg_companies
SELECT company_key, company_name, stores_utc, count(*) AS future_dated_rows, max(txn_timestamp) AS latest_timestamp
FROM stg_inventory_cost_txn JOIN stg_companies USING (company_key)
WHERE txn_timestamp > TIMESTAMP '2025-02-02'
GROUP BY ALL
