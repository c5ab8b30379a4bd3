-- What the volume monitor covered and found.
-- uses: volume_monitor
SELECT count(DISTINCT company_key) AS companies, count(DISTINCT txn_date) AS days, count(*) AS company_days,
       count(*) FILTER (row_count = 0) AS zero_days, count(*) FILTER (is_anomaly) AS flagged,
       count(*) FILTER (direction = 'DROP') AS drops, count(*) FILTER (direction = 'SPIKE') AS spikes,
       count(*) FILTER (is_anomaly AND row_count = 0) AS flagged_zero_days
FROM volume_monitor
