-- Open orders per company and day, from each day that an order lived through.
-- uses: fct_work_order_lead_time
WITH counted AS (
    SELECT company_key, ordered_at::DATE AS raised, completed_at::DATE AS done, estimated_value,
           min(ordered_at::DATE) OVER () AS first_day, max(ordered_at::DATE) OVER () AS last_day
    FROM fct_work_order_lead_time
    WHERE is_deleted = 0 AND ordered_at IS NOT NULL AND coalesce(lead_time_days, 0) >= 0
), order_days AS (
    SELECT company_key, raised, done, estimated_value,
           unnest(generate_series(raised, least(done, last_day), INTERVAL 1 DAY))::DATE AS day
    FROM counted
    UNION ALL BY NAME
    SELECT company_key, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT company_key, first_day, last_day FROM counted)
)
SELECT company_key, day AS backlog_date, count(*) FILTER (raised = day) AS orders_raised,
       count(*) FILTER (done = day) AS orders_completed, count(*) FILTER (is_open) AS open_orders,
       round(coalesce(fsum(estimated_value) FILTER (is_open), 0)::DECIMAL(38, 8), 2)::DOUBLE AS open_value,
       avg(day - raised) FILTER (is_open) AS avg_age_days
FROM (SELECT *, raised IS NOT NULL AND done IS DISTINCT FROM day AS is_open FROM order_days)
GROUP BY ALL
