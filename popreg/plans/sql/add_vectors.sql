-- Element-wise single-precision sums of every accepted vector pair.
SELECT pair_id, CAST(i - 1 AS INTEGER) AS pos, CAST(a[i] + b[i] AS FLOAT) AS c
FROM vector_pairs, generate_series(1, len(a)) AS t(i)
WHERE a IS NOT NULL AND b IS NOT NULL AND len(a) = len(b)
