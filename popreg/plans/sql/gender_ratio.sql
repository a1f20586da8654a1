-- Men, women and men per woman.
WITH p AS (SELECT DISTINCT uid, gender FROM citizens),
c AS (SELECT count(*) FILTER (WHERE gender = 'E') AS males, count(*) FILTER (WHERE gender = 'K') AS females FROM p)
SELECT males, females, CASE WHEN females = 0 THEN NULL ELSE males / females END AS ratio FROM c
