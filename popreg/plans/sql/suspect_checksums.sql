-- Runs whose printed checksum is missing, negative or too large.
WITH r AS (SELECT DISTINCT run_id, host, device, vector_length, printed_sum FROM benchmark_runs)
SELECT run_id, host, device, vector_length, printed_sum,
       CASE WHEN printed_sum IS NULL THEN 'missing' WHEN printed_sum < 0 THEN 'negative' ELSE 'too_large' END AS reason
FROM r WHERE printed_sum IS NULL OR printed_sum < 0 OR printed_sum > 198 * vector_length
