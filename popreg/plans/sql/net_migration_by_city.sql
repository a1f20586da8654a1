-- Registered and resident plausible-age persons per city, with inflow, outflow and net migration.
WITH p AS (SELECT DISTINCT * FROM citizens),
q AS (
  SELECT *,
         CASE WHEN regexp_full_match(split_part(birth_date, '/', 3), '[0-9]{1,9}')
              THEN CAST(split_part(birth_date, '/', 3) AS INTEGER) END AS birth_year
  FROM p
),
a AS (SELECT *, 2009 - birth_year AS age FROM q),
k AS (SELECT reg_city, address_city, reg_city IS DISTINCT FROM address_city AS moved FROM a WHERE age <= 150),
s AS (SELECT reg_city AS city, 1 AS reg, 0 AS res, 0 AS inflow, CAST(moved AS INTEGER) AS outflow FROM k
      UNION ALL
      SELECT address_city, 0, 1, CAST(moved AS INTEGER), 0 FROM k)
SELECT city, sum(reg) AS registered, sum(res) AS residents, sum(inflow) AS inflow, sum(outflow) AS outflow,
       sum(inflow) - sum(outflow) AS net
FROM s WHERE city IS NOT NULL GROUP BY city
