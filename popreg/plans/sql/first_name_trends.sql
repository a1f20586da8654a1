WITH p AS (SELECT DISTINCT uid, gender, first_name, CAST(split_part(birth_date, '/', 3) AS INTEGER) AS birth_year
           FROM citizens WHERE regexp_full_match(split_part(birth_date, '/', 3), '[0-9]{1,9}') AND gender IN ('E', 'K')),
c AS (SELECT gender, CAST(birth_year // 10 * 10 AS INTEGER) AS decade, first_name, count(*) AS n
      FROM p WHERE 2009 - birth_year <= 150 GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY gender, decade ORDER BY n DESC, first_name) AS INTEGER) AS rank,
             n / sum(n) OVER (PARTITION BY gender, decade) AS share FROM c)
SELECT r.gender, r.decade, r.rank, r.first_name, r.n, r.share, b.rank AS previous_rank
FROM r LEFT JOIN r b ON b.gender = r.gender AND b.decade = r.decade - 10 AND b.first_name = r.first_name
WHERE r.rank <= 10
