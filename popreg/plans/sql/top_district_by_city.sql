-- The most populous address district of each address city.
WITH p AS (SELECT DISTINCT uid, address_city, address_district FROM citizens
           WHERE address_city IS NOT NULL AND address_district IS NOT NULL),
c AS (SELECT address_city, address_district, count(*) AS population FROM p GROUP BY ALL)
SELECT address_city, address_district, population, sum(population) OVER (PARTITION BY address_city) AS city_population
FROM c QUALIFY row_number() OVER (PARTITION BY address_city ORDER BY population DESC, address_district) = 1
