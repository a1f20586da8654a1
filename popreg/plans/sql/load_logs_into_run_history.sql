WITH logs AS (
    SELECT * FROM timing_logs
    QUALIFY row_number() OVER (PARTITION BY host, content ORDER BY written_at, log_file) = 1
), lines AS (
    SELECT log_file, host, written_at, unnest(range(1, len(string_split(content, chr(10))) + 1)) AS line_no,
           string_split(content, chr(10)) AS l FROM logs
), words AS (
    SELECT log_file, host, written_at, line_no, regexp_split_to_array(trim(l[line_no], E' \t\r'), '\s+') AS h,
           regexp_split_to_array(trim(coalesce(l[line_no + 2], ''), E' \t\r'), '\s+') AS t FROM lines
), runs AS (
    SELECT host, h[1] AS device, CAST(h[4] AS BIGINT) AS vector_length, 'log' AS source, written_at AS measured_at,
           CAST(regexp_extract(t[2], '^(\d+)m', 1) AS DOUBLE) * 60 + CAST(regexp_extract(t[2], 'm([\d.]+)s$', 1) AS DOUBLE) AS seconds,
           log_file, line_no, 0 AS run_id
    FROM words WHERE h[1] IN ('CPU', 'GPU') AND regexp_full_match(h[4], '[+-]?\d+') AND t[1] = 'real'
                 AND regexp_full_match(t[2], '\d+m\d+(\.\d*)?s')
    UNION ALL
    SELECT DISTINCT host, device, vector_length, 'history', started_at, real_s, '', 0, run_id
    FROM benchmark_runs WHERE real_s IS NOT NULL
)
SELECT host, device, vector_length, count(*) OVER (PARTITION BY host, device, vector_length) AS runs, source, measured_at, seconds
FROM runs QUALIFY row_number() OVER (PARTITION BY host, device, vector_length
                                     ORDER BY measured_at DESC, source DESC, log_file DESC, line_no DESC, run_id DESC) = 1
