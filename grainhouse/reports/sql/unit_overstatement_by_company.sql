-- Labour hours per company, converted and as sourced.
-- uses: fct_labour_hours, stg_companies
SELECT company_key, company_name, sum(work_hours) AS correct_hours, sum(work_hours_as_sourced) AS naive_hours,
       count(*) FILTER (was_unit_converted = 1) AS rows_in_seconds, naive_hours / correct_hours AS overstatement
FROM fct_labour_hours JOIN stg_companies USING (company_key)
WHERE is_deleted = 0
GROUP BY company_key, company_name
