-- Cities whose area is missing, null or not positive, and areas nobody lives in.
WITH pop AS (SELECT reg_city AS city, count(DISTINCT uid) AS population FROM citizens GROUP BY reg_city)
SELECT p.city, p.population,
       CASE WHEN ar.city IS NULL THEN 'missing' WHEN ar.area_km2 IS NULL THEN 'null' ELSE 'not_positive' END AS issue
FROM pop p LEFT JOIN city_areas ar ON ar.city = p.city
WHERE ar.city IS NULL OR ar.area_km2 IS NULL OR ar.area_km2 <= 0
UNION ALL
SELECT ar.city, 0 AS population, 'unused' AS issue
FROM city_areas ar WHERE ar.city NOT IN (SELECT city FROM pop)
