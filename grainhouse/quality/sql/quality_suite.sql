-- The checks counted per suite and in total.
-- uses: check_results
SELECT coalesce(suite, 'TOTAL') AS suite, count(*) AS checks, count(*) FILTER (status = 'PASS') AS passed,
       count(*) FILTER (status = 'WARN') AS warned, count(*) FILTER (status = 'ERROR') AS errored,
       sum(failures)::BIGINT AS failures,
       CASE WHEN errored > 0 THEN 'ERROR' WHEN warned > 0 THEN 'WARN' ELSE 'PASS' END AS status
FROM check_results
GROUP BY ROLLUP (suite)
