-- Companies ranked by their number of bookings.
-- uses: fct_labour_hours, stg_companies
SELECT company_key, company_name, c.source_system, stores_utc, count(*) AS bookings,
       (rank() OVER (ORDER BY count(*) DESC))::INT AS booking_rank
FROM fct_labour_hours JOIN stg_companies c USING (company_key)
GROUP BY company_key, company_name, c.source_system, stores_utc
