-- The volume alerts that stand once all extracts have arrived.
-- uses: volume_monitor_trailing
SELECT * EXCLUDE (is_anomaly) FROM volume_monitor_trailing WHERE is_anomaly
