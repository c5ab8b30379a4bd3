-- The days of 2022 through 2026, with a fiscal year from July.
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS calendar_date, year(d) AS calendar_year,
       quarter(d) AS calendar_quarter, month(d) AS calendar_month, day(d) AS day_of_month,
       year(d) + (month(d) > 6)::INT AS fiscal_year, (month(d) + 5) % 12 + 1 AS fiscal_period,
       (isodow(d) <= 5)::INT AS is_working_day
FROM range(DATE '2022-01-01', DATE '2027-01-01', INTERVAL 1 DAY) days(d)
