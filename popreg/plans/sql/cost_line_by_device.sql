-- Least-squares cost line per device over the latest runs.
WITH r AS (SELECT DISTINCT * FROM benchmark_runs WHERE real_s IS NOT NULL),
latest AS (SELECT host, device, vector_length, run_id, real_s, started_at FROM r
           QUALIFY row_number() OVER (PARTITION BY host, device, vector_length ORDER BY started_at DESC, run_id DESC) = 1)
SELECT device, count(*) AS n,
       CASE WHEN count(DISTINCT vector_length) >= 2 THEN regr_intercept(real_s, vector_length) END AS intercept,
       CASE WHEN count(DISTINCT vector_length) >= 2 THEN regr_slope(real_s, vector_length) * 10000000 END AS slope_per_1e7
FROM latest GROUP BY device
