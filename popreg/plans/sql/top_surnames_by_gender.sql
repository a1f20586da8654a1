-- The ten commonest surnames among men and among women.
WITH p AS (SELECT DISTINCT uid, gender, last_name FROM citizens WHERE gender IN ('E', 'K')),
c AS (SELECT gender, last_name, count(*) AS n FROM p GROUP BY ALL)
SELECT gender, CAST(row_number() OVER (PARTITION BY gender ORDER BY n DESC, last_name ASC NULLS LAST) AS INTEGER) AS rank,
       last_name, n
FROM c QUALIFY rank <= 10
