-- The ten most populous registration cities.
WITH pop AS (SELECT reg_city AS city, count(DISTINCT uid) AS population FROM citizens GROUP BY reg_city)
SELECT CAST(row_number() OVER (ORDER BY population DESC, city) AS INTEGER) AS city_rank, city, population
FROM pop ORDER BY population DESC, city LIMIT 10
