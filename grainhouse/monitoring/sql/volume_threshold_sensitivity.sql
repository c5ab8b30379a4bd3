-- Company-days flagged by each statistic at thresholds 3 to 6.
-- uses: volume_monitor
SELECT threshold, (SELECT count(*) FROM volume_monitor) AS company_days,
       (SELECT count(*) FROM volume_monitor WHERE abs(poisson_residual) >= threshold) AS poisson_flags,
       (SELECT count(*) FROM volume_monitor WHERE abs(robust_z) >= threshold) AS robust_z_flags,
       (SELECT count(*) FROM volume_monitor WHERE least(abs(poisson_residual), abs(robust_z)) >= threshold)
           AS both_flags
FROM (VALUES (3), (4), (5), (6)) thresholds(threshold)
