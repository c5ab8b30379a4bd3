-- The work centre master, trimmed.
SELECT company_code AS company_key, nullif(trim(work_centre_code, ' '), '') AS work_centre_code,
       nullif(trim(description, ' '), '') AS work_centre_description, capacity_hours_per_week, labour_rate
FROM work_centre_master
