-- Share of plausible-age persons living outside their registration city and district.
WITH p AS (SELECT DISTINCT * FROM citizens),
q AS (
  SELECT *,
         CASE WHEN strpos(birth_date, '/') > 0 THEN split_part(birth_date, '/', 2) END AS birth_month,
         CASE WHEN regexp_full_match(split_part(birth_date, '/', 3), '[0-9]{1,9}')
              THEN CAST(split_part(birth_date, '/', 3) AS INTEGER) END AS birth_year
  FROM p
),
a AS (SELECT *, 2009 - birth_year AS age FROM q),
m AS (SELECT count(*) AS population,
             count(*) FILTER (WHERE reg_city IS DISTINCT FROM address_city) AS cross_city,
             count(*) FILTER (WHERE reg_district IS DISTINCT FROM address_district) AS cross_district
      FROM a WHERE age <= 150)
SELECT population, cross_city, cross_city / population AS cross_city_share,
       cross_district, cross_district / population AS cross_district_share FROM m
