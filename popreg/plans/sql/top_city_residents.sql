-- Persons registered in one of the ten most populous cities.
WITH pop AS (SELECT reg_city AS city, count(DISTINCT uid) AS population FROM citizens GROUP BY reg_city),
top AS (SELECT city, CAST(row_number() OVER (ORDER BY population DESC, city) AS INTEGER) AS city_rank
        FROM pop ORDER BY population DESC, city LIMIT 10)
SELECT DISTINCT c.uid, c.reg_city, t.city_rank FROM citizens c JOIN top t ON c.reg_city = t.city
