-- Monthly stock spend once all extracts have arrived.
-- uses: live_inventory
SELECT company_key, date_trunc('month', txn_timestamp)::DATE AS month_start, count(*) AS txn_count,
       count(*) FILTER (quantity > 1000000) AS corrupt_quantity_rows, sum(total_amount) AS spend,
       max(extract_date) AS last_extract_date
FROM live_inventory
GROUP BY ALL
