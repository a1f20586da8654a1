-- Persons per registration city.
SELECT reg_city, count(DISTINCT uid) AS population FROM citizens GROUP BY reg_city
