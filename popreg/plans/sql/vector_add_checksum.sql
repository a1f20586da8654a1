-- Length, double-precision total and null count of every accepted pair's sum vector.
WITH e AS (SELECT pair_id, len(a) AS length, CAST(a[i] + b[i] AS FLOAT) AS c
           FROM vector_pairs, generate_series(1, len(a)) AS t(i)
           WHERE a IS NOT NULL AND b IS NOT NULL AND len(a) = len(b))
SELECT pair_id, CAST(any_value(length) AS BIGINT) AS length, coalesce(sum(CAST(c AS DOUBLE)), 0.0) AS total,
       count(*) - count(c) AS null_elements
FROM e GROUP BY pair_id
