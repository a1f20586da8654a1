-- CPU against GPU mean wall time per vector length.
WITH r AS (SELECT DISTINCT * FROM benchmark_runs WHERE real_s IS NOT NULL),
latest AS (SELECT host, device, vector_length, run_id, real_s, started_at FROM r
           QUALIFY row_number() OVER (PARTITION BY host, device, vector_length ORDER BY started_at DESC, run_id DESC) = 1),
m AS (SELECT vector_length, avg(real_s) FILTER (WHERE device = 'CPU') AS cpu_mean,
             avg(real_s) FILTER (WHERE device = 'GPU') AS gpu_mean FROM latest GROUP BY vector_length)
SELECT vector_length, cpu_mean, gpu_mean, CASE WHEN cpu_mean <> 0 THEN gpu_mean / cpu_mean END AS gpu_over_cpu,
       gpu_mean < cpu_mean AS gpu_faster
FROM m WHERE cpu_mean IS NOT NULL AND gpu_mean IS NOT NULL
