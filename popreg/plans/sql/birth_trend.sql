-- Elastic-net trend of births per year: fitted on train years, predicted for test years.
WITH p AS (SELECT DISTINCT * FROM citizens),
q AS (
  SELECT *,
         CASE WHEN strpos(birth_date, '/') > 0 THEN split_part(birth_date, '/', 2) END AS birth_month,
         CASE WHEN regexp_full_match(split_part(birth_date, '/', 3), '[0-9]{1,9}')
              THEN CAST(split_part(birth_date, '/', 3) AS INTEGER) END AS birth_year
  FROM p
),
a AS (SELECT *, 2009 - birth_year AS age FROM q),
y AS (SELECT birth_year, count(*) AS births FROM a WHERE age <= 150 GROUP BY birth_year),
s AS (SELECT *, CAST(('0x' || substr(md5('split:2021:' || CAST(birth_year AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 AS u FROM y),
m AS (SELECT avg(birth_year) AS mx, avg(births) AS my, stddev_pop(birth_year) AS sx, stddev_pop(births) AS sy,
             corr(birth_year, births) AS r FROM s WHERE u < 0.7),
f AS (SELECT mx, my, CASE WHEN sx = 0 OR sy = 0 OR r IS NULL THEN 0.0
             ELSE sign(r) * greatest(abs(r) - 0.24 / sy, 0) / (1 + 0.06 / sy) * sy / sx END AS slope FROM m)
SELECT s.birth_year, s.births, (f.my - f.slope * f.mx) + f.slope * s.birth_year AS prediction
FROM s CROSS JOIN f WHERE s.u >= 0.8
