-- Aging flag per city; cities with nobody over 65 are absent.
WITH p AS (SELECT DISTINCT * FROM citizens),
q AS (
  SELECT *,
         CASE WHEN strpos(birth_date, '/') > 0 THEN split_part(birth_date, '/', 2) END AS birth_month,
         CASE WHEN regexp_full_match(split_part(birth_date, '/', 3), '[0-9]{1,9}')
              THEN CAST(split_part(birth_date, '/', 3) AS INTEGER) END AS birth_year
  FROM p
),
a AS (SELECT *, 2009 - birth_year AS age FROM q),
c AS (SELECT reg_city, count(*) AS total, count(*) FILTER (WHERE age > 60) AS o60, count(*) FILTER (WHERE age > 65) AS o65
      FROM a GROUP BY reg_city)
SELECT reg_city, o60 / total AS share_over_60, o65 / total AS share_over_65,
       (o60 / total > 0.10 OR o65 / total > 0.07) AS is_aging
FROM c WHERE o65 > 0
