-- The three commonest surnames in each of the ten most populous cities.
WITH p AS (SELECT DISTINCT uid, reg_city, last_name FROM citizens),
pop AS (SELECT reg_city AS city, count(*) AS population FROM p GROUP BY reg_city),
top AS (SELECT city, CAST(row_number() OVER (ORDER BY population DESC, city) AS INTEGER) AS city_rank
        FROM pop ORDER BY population DESC, city LIMIT 10),
cells AS (SELECT t.city_rank, t.city, p.last_name, count(*) AS n
          FROM p JOIN top t ON p.reg_city = t.city GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY n DESC, last_name ASC NULLS LAST) AS INTEGER) AS rank FROM cells)
SELECT city_rank, city, rank, last_name, n FROM ranked WHERE rank <= 3
