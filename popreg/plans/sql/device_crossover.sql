-- Vector length where the CPU and GPU cost lines over the latest runs cross.
WITH r AS (SELECT DISTINCT * FROM benchmark_runs WHERE real_s IS NOT NULL),
latest AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY host, device, vector_length
                                                     ORDER BY started_at DESC, run_id DESC) = 1),
l AS (SELECT device, regr_intercept(real_s, vector_length) AS i, regr_slope(real_s, vector_length) * 10000000 AS s
      FROM latest GROUP BY device),
w AS (SELECT max(i) FILTER (WHERE device = 'CPU') AS ia, max(s) FILTER (WHERE device = 'CPU') AS sa,
             max(i) FILTER (WHERE device = 'GPU') AS ib, max(s) FILTER (WHERE device = 'GPU') AS sb FROM l)
SELECT CASE WHEN sa <> sb THEN (ib - ia) * 10000000 / (sa - sb) END AS crossover_length,
       CASE WHEN sa > sb THEN 'GPU' WHEN sb > sa THEN 'CPU' END AS faster_above
FROM w
