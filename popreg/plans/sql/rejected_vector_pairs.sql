-- Vector pairs that cannot be added, with the reason.
SELECT pair_id, CASE WHEN a IS NULL THEN 'a_null' WHEN b IS NULL THEN 'b_null' ELSE 'length_mismatch' END AS reason
FROM vector_pairs WHERE a IS NULL OR b IS NULL OR len(a) <> len(b)
