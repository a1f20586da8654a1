-- Persons whose birth date gives no year, an age above 150 or a future birth.
WITH p AS (SELECT DISTINCT * FROM citizens),
q AS (
  SELECT *,
         CASE WHEN strpos(birth_date, '/') > 0 THEN split_part(birth_date, '/', 2) END AS birth_month,
         CASE WHEN regexp_full_match(split_part(birth_date, '/', 3), '[0-9]{1,9}')
              THEN CAST(split_part(birth_date, '/', 3) AS INTEGER) END AS birth_year
  FROM p
),
a AS (SELECT *, 2009 - birth_year AS age FROM q)
SELECT uid, birth_date, CASE WHEN birth_year IS NULL THEN 'no_year' WHEN age > 150 THEN 'too_old' ELSE 'future' END AS reason
FROM a WHERE birth_year IS NULL OR age > 150 OR birth_year > 2009
