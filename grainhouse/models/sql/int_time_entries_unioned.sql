-- The bookings of both time systems, with their cost.
-- uses: stg_time_entries_modern, stg_time_entries_legacy
SELECT *, round((work_hours * hourly_rate)::DECIMAL(38, 8), 2)::DOUBLE AS labour_cost
FROM (
    SELECT *, 1 AS has_time_of_day FROM stg_time_entries_modern
    UNION ALL
    SELECT *, 0 FROM stg_time_entries_legacy
)
