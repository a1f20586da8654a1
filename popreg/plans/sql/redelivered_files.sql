-- Files delivered more than once and whether all deliveries were identical.
WITH p AS (SELECT DISTINCT file_name, delivered_at, line_no, line FROM register_deltas),
dl AS (SELECT file_name, delivered_at, list_sort(list(line_no || ':' || line)) AS content FROM p GROUP BY ALL)
SELECT file_name, count(*) AS deliveries, min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at,
       count(DISTINCT content) = 1 AS identical
FROM dl GROUP BY file_name HAVING count(*) >= 2
