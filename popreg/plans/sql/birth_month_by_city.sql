-- Share of each valid birth month per registration city.
WITH p AS (SELECT DISTINCT * FROM citizens),
q AS (
  SELECT *,
         CASE WHEN strpos(birth_date, '/') > 0 THEN split_part(birth_date, '/', 2) END AS birth_month,
         CASE WHEN regexp_full_match(split_part(birth_date, '/', 3), '[0-9]{1,9}')
              THEN CAST(split_part(birth_date, '/', 3) AS INTEGER) END AS birth_year
  FROM p
),
a AS (SELECT *, 2009 - birth_year AS age FROM q),
tot AS (SELECT reg_city, count(*) AS total FROM a GROUP BY reg_city)
SELECT a.reg_city, a.birth_month, count(*) AS n, count(*) / any_value(t.total) AS share
FROM a JOIN tot t USING (reg_city)
WHERE a.birth_month IN ('1','2','3','4','5','6','7','8','9','10','11','12')
GROUP BY a.reg_city, a.birth_month
