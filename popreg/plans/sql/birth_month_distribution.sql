-- Births per valid month for men and women, as shares of each gender.
WITH p AS (SELECT DISTINCT * FROM citizens),
q AS (
  SELECT *,
         CASE WHEN strpos(birth_date, '/') > 0 THEN split_part(birth_date, '/', 2) END AS birth_month,
         CASE WHEN regexp_full_match(split_part(birth_date, '/', 3), '[0-9]{1,9}')
              THEN CAST(split_part(birth_date, '/', 3) AS INTEGER) END AS birth_year
  FROM p
),
a AS (SELECT *, 2009 - birth_year AS age FROM q),
g AS (SELECT gender, birth_month FROM a WHERE gender IN ('E', 'K')),
tot AS (SELECT gender, count(*) AS total FROM g GROUP BY gender)
SELECT g.gender, g.birth_month, count(*) AS n, count(*) / any_value(t.total) AS share
FROM g JOIN tot t USING (gender)
WHERE g.birth_month IN ('1','2','3','4','5','6','7','8','9','10','11','12')
GROUP BY g.gender, g.birth_month
