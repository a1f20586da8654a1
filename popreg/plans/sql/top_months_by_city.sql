-- The two commonest birth-month tokens in each of the ten most populous cities.
WITH p AS (SELECT DISTINCT * FROM citizens),
q AS (
  SELECT *,
         CASE WHEN strpos(birth_date, '/') > 0 THEN split_part(birth_date, '/', 2) END AS birth_month,
         CASE WHEN regexp_full_match(split_part(birth_date, '/', 3), '[0-9]{1,9}')
              THEN CAST(split_part(birth_date, '/', 3) AS INTEGER) END AS birth_year
  FROM p
),
a AS (SELECT *, 2009 - birth_year AS age FROM q),
pop AS (SELECT reg_city AS city, count(*) AS population FROM a GROUP BY reg_city),
top AS (SELECT city, CAST(row_number() OVER (ORDER BY population DESC, city) AS INTEGER) AS city_rank
        FROM pop ORDER BY population DESC, city LIMIT 10),
cells AS (SELECT t.city_rank, t.city, a.birth_month, count(*) AS n
          FROM a JOIN top t ON a.reg_city = t.city GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY n DESC, birth_month ASC NULLS LAST) AS INTEGER) AS rank FROM cells)
SELECT city_rank, city, rank, birth_month, n FROM ranked WHERE rank <= 2
