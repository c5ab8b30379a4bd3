-- Each month's spend before and after its close.
-- uses: live_inventory
SELECT company_key, date_trunc('month', txn_timestamp)::DATE AS month_start,
       count(*) FILTER (timely) AS rows_at_close, count(*) FILTER (NOT timely) AS late_rows,
       coalesce(sum(total_amount) FILTER (timely), 0) AS spend_at_close,
       coalesce(sum(total_amount) FILTER (NOT timely), 0) AS late_spend,
       coalesce(sum(total_amount), 0) AS final_spend, max(extract_date - txn_timestamp::DATE)::INT AS max_delay_days
FROM (SELECT *, extract_date <= last_day(txn_timestamp) + 1 AS timely FROM live_inventory)
WHERE txn_timestamp IS NOT NULL
GROUP BY ALL
