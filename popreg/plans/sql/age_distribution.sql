-- Persons per age band, no plausibility filter.
WITH p AS (SELECT DISTINCT * FROM citizens),
q AS (
  SELECT *,
         CASE WHEN strpos(birth_date, '/') > 0 THEN split_part(birth_date, '/', 2) END AS birth_month,
         CASE WHEN regexp_full_match(split_part(birth_date, '/', 3), '[0-9]{1,9}')
              THEN CAST(split_part(birth_date, '/', 3) AS INTEGER) END AS birth_year
  FROM p
),
a AS (SELECT *, 2009 - birth_year AS age FROM q),
b AS (SELECT CASE WHEN age IS NULL OR age < 0 THEN 'others' WHEN age <= 18 THEN '0-18' WHEN age <= 28 THEN '19-28'
                  WHEN age <= 38 THEN '29-38' WHEN age <= 48 THEN '39-48' WHEN age <= 59 THEN '49-59' ELSE '>60' END AS age_group
      FROM a)
SELECT age_group, count(*) AS n,
       CAST(CASE age_group WHEN '0-18' THEN 1 WHEN '19-28' THEN 2 WHEN '29-38' THEN 3 WHEN '39-48' THEN 4
            WHEN '49-59' THEN 5 WHEN '>60' THEN 6 ELSE 7 END AS INTEGER) AS band_order
FROM b GROUP BY age_group
