-- The repeatable 0.1% sample of plausible-age persons.
WITH p AS (SELECT DISTINCT * FROM citizens),
q AS (
  SELECT *,
         CASE WHEN strpos(birth_date, '/') > 0 THEN split_part(birth_date, '/', 2) END AS birth_month,
         CASE WHEN regexp_full_match(split_part(birth_date, '/', 3), '[0-9]{1,9}')
              THEN CAST(split_part(birth_date, '/', 3) AS INTEGER) END AS birth_year
  FROM p
),
a AS (SELECT *, 2009 - birth_year AS age FROM q),
s AS (SELECT uid, CAST(('0x' || substr(md5('sample:2021:' || CAST(uid AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 AS u
      FROM a WHERE age <= 150)
SELECT uid, u FROM s WHERE u < 0.001
