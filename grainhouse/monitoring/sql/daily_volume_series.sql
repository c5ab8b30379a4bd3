-- Each feed's gapless daily counts per known company, without its first and last day.
-- uses: live_inventory, fct_labour_hours, fct_work_order_lead_time
WITH activity(feed, company_key, day) AS (
    SELECT 'inventory', company_key, txn_timestamp::DATE FROM live_inventory
    UNION ALL
    SELECT 'labour', company_key, strptime(booked_date_key::VARCHAR, '%Y%m%d')::DATE
    FROM fct_labour_hours WHERE is_deleted = 0
    UNION ALL
    SELECT 'work_orders', company_key, ordered_at::DATE FROM fct_work_order_lead_time WHERE is_deleted = 0
), counted AS (
    SELECT feed, company_key, day, count(*) AS n,
           min(day) OVER (PARTITION BY feed) AS first_day, max(day) OVER (PARTITION BY feed) AS last_day
    FROM activity
    WHERE day IS NOT NULL AND company_key IN (SELECT company_code FROM company_master)
    GROUP BY feed, company_key, day
), all_days AS (
    SELECT feed, company_key, unnest(range(first_day + 1, last_day, INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT feed, company_key, first_day, last_day FROM counted)
)
SELECT feed, company_key, day, coalesce(n, 0) AS row_count
FROM all_days LEFT JOIN counted USING (feed, company_key, day)
