-- The checks on the figures themselves.
-- uses: fct_inventory_transaction_cost, fct_work_order_lead_time, fct_labour_hours_variance, future_dated_transactions
WITH counted(check_name, failures) AS (
    SELECT 'inventory_reconciles', (count(*) <> (SELECT count(*) FROM inventory_cost_txn))::BIGINT
    FROM fct_inventory_transaction_cost
    UNION ALL
    SELECT 'no_epoch_date_keys', count(*)
    FROM (SELECT txn_date_key AS day FROM fct_inventory_transaction_cost
          UNION ALL SELECT booked_date_key FROM fct_labour_hours
          UNION ALL SELECT unnest([ordered_date_key, completed_date_key]) FROM fct_work_order_lead_time)
    WHERE day = 19700101
    UNION ALL
    SELECT 'no_future_transactions', count(*) FROM future_dated_transactions
    UNION ALL
    SELECT 'no_implausible_hours', count(*) FILTER (work_hours > 24) FROM fct_labour_hours
    UNION ALL
    SELECT 'seconds_converted',
           count(*) FILTER (NOT (work_hours <= 24 AND work_hours < work_hours_as_sourced AND was_unit_converted = 1))
    FROM fct_labour_hours WHERE source_hours_unit = 'SEC'
    UNION ALL
    SELECT 'pct_null_when_unbooked', count(hours_variance_pct) FROM fct_labour_hours_variance WHERE booking_count = 0
)
SELECT *, if(failures = 0, 'PASS', 'ERROR') AS status FROM counted
