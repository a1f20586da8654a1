WITH p AS (SELECT DISTINCT uid, reg_city, last_name FROM citizens WHERE last_name IS NOT NULL),
c AS (SELECT reg_city, last_name, count(*) AS n FROM p GROUP BY ALL),
e AS (SELECT *, CAST(sum(n) OVER (PARTITION BY reg_city) AS DOUBLE) * sum(n) OVER (PARTITION BY last_name)
                / sum(n) OVER () AS expected FROM c),
s AS (SELECT *, n * ln(n / expected) AS score FROM e WHERE n > expected)
SELECT reg_city, CAST(row_number() OVER (PARTITION BY reg_city ORDER BY score DESC, last_name) AS INTEGER) AS rank,
       last_name, n, expected, score
FROM s QUALIFY rank <= 10
