-- Distinct surnames per city, the commonest surname and its share.
WITH p AS (SELECT DISTINCT uid, reg_city, last_name FROM citizens),
pop AS (SELECT reg_city, count(*) AS population, count(DISTINCT last_name) AS distinct_surnames FROM p GROUP BY reg_city),
c AS (SELECT reg_city, last_name, count(*) AS n FROM p WHERE last_name IS NOT NULL GROUP BY ALL),
t AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY reg_city ORDER BY n DESC, last_name) = 1)
SELECT pop.reg_city, pop.population, pop.distinct_surnames, t.last_name AS top_surname, t.n / pop.population AS top_share
FROM pop LEFT JOIN t USING (reg_city)
