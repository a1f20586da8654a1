-- Density of every registration city with plausible-age residents.
WITH p AS (SELECT DISTINCT * FROM citizens),
q AS (
  SELECT *,
         CASE WHEN strpos(birth_date, '/') > 0 THEN split_part(birth_date, '/', 2) END AS birth_month,
         CASE WHEN regexp_full_match(split_part(birth_date, '/', 3), '[0-9]{1,9}')
              THEN CAST(split_part(birth_date, '/', 3) AS INTEGER) END AS birth_year
  FROM p
),
a AS (SELECT *, 2009 - birth_year AS age FROM q),
pop AS (SELECT reg_city AS city, count(*) AS population FROM a WHERE age <= 150 GROUP BY reg_city)
SELECT t.city, t.population, ar.area_km2,
       CASE WHEN ar.area_km2 IS NULL OR ar.area_km2 = 0 THEN NULL ELSE t.population / ar.area_km2 END AS density
FROM pop t LEFT JOIN city_areas ar ON ar.city = t.city
