-- Least-squares trend of births per birth year for every registration city.
WITH p AS (SELECT DISTINCT * FROM citizens),
q AS (
  SELECT *,
         CASE WHEN strpos(birth_date, '/') > 0 THEN split_part(birth_date, '/', 2) END AS birth_month,
         CASE WHEN regexp_full_match(split_part(birth_date, '/', 3), '[0-9]{1,9}')
              THEN CAST(split_part(birth_date, '/', 3) AS INTEGER) END AS birth_year
  FROM p
),
a AS (SELECT *, 2009 - birth_year AS age FROM q),
y AS (SELECT reg_city, birth_year, count(*) AS births FROM a WHERE age <= 150 GROUP BY ALL)
SELECT reg_city, count(*) AS n_years,
       CASE WHEN count(DISTINCT birth_year) >= 2 THEN regr_slope(births, birth_year) END AS slope,
       CASE WHEN count(DISTINCT birth_year) >= 2 THEN regr_intercept(births, birth_year) END AS intercept
FROM y GROUP BY reg_city
