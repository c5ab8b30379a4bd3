-- Monthly spend under the right time rule and under the two wrong ones.
WITH timed AS (
    SELECT company_code AS company_key, total_amount, txn_timestamp AS never,
           txn_timestamp AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Oslo' AS always,
           if(stores_utc = 1, always, never) AS correct
    FROM inventory_cost_txn LEFT JOIN company_master USING (company_code)
    WHERE is_deleted = 0 AND correct::DATE > DATE '1970-01-02'
)
SELECT company_key, date_trunc('month', moment)::DATE AS month_start,
       count(*) FILTER (rule = 'correct') AS rows_correct, count(*) FILTER (rule = 'never') AS rows_never,
       count(*) FILTER (rule = 'always') AS rows_always,
       coalesce(sum(total_amount) FILTER (rule = 'correct'), 0) AS amount_correct,
       coalesce(sum(total_amount) FILTER (rule = 'never'), 0) AS amount_never,
       coalesce(sum(total_amount) FILTER (rule = 'always'), 0) AS amount_always
FROM timed UNPIVOT (moment FOR rule IN (correct, never, always))
GROUP BY ALL
