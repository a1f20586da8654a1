-- Persons new through the change files, scored by models fitted on the snapshot's train split.
-- The row without a feature value holds the priors, for values that the vocabulary lacks.
WITH plausible AS (SELECT * FROM citizens WHERE regexp_full_match(split_part(birth_date, '/', 3), '[0-9]{1,9}')
                   AND 2009 - CAST(split_part(birth_date, '/', 3) AS BIGINT) <= 150),
train AS (SELECT DISTINCT uid FROM citizens
          WHERE CAST(('0x' || substr(md5('split:2021:' || CAST(uid AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.7),
city_a AS (SELECT DISTINCT uid, address_district AS f, address_city AS l FROM plausible WHERE address_district IS NOT NULL AND address_city IS NOT NULL),
city_f AS (SELECT f, row_number() OVER (ORDER BY count(*) DESC, f) - 1 AS idx FROM city_a GROUP BY f),
city_l AS (SELECT l, row_number() OVER (ORDER BY count(*) DESC, l) - 1 AS idx FROM city_a GROUP BY l),
city_t AS (SELECT f, l, city_f.idx < (SELECT max(idx) FROM city_f) AS in_slot
        FROM city_a JOIN city_f USING (f) JOIN train USING (uid)),
city_c AS (SELECT l, count(*) AS n, count(*) FILTER (in_slot) AS t FROM city_t GROUP BY l),
city_p AS (SELECT l, t, (n + 1) / (SELECT sum(n) + count(*) FROM city_c) AS prior FROM city_c),
city_s AS (SELECT v.f, p.l, CASE WHEN v.idx < d.d THEN prior * (coalesce(x.n, 0) + 1) / (t + d.d) ELSE prior END AS score
        FROM (SELECT f, idx FROM city_f UNION ALL SELECT NULL, (SELECT max(idx) FROM city_f)) v
        CROSS JOIN city_p p CROSS JOIN (SELECT max(idx) AS d FROM city_f) d
        LEFT JOIN (SELECT f, l, count(*) AS n FROM city_t GROUP BY f, l) x ON x.f = v.f AND x.l = p.l),
city_b AS (SELECT f, l, score / sum(score) OVER (PARTITION BY f) AS prob FROM city_s JOIN city_l USING (l)
        QUALIFY row_number() OVER (PARTITION BY f ORDER BY score DESC, idx) = 1),
sex_a AS (SELECT DISTINCT uid, first_name AS f, gender AS l FROM plausible WHERE first_name IS NOT NULL AND gender IS NOT NULL),
sex_f AS (SELECT f, row_number() OVER (ORDER BY count(*) DESC, f) - 1 AS idx FROM sex_a GROUP BY f),
sex_l AS (SELECT l, row_number() OVER (ORDER BY count(*) DESC, l) - 1 AS idx FROM sex_a GROUP BY l),
sex_t AS (SELECT f, l, sex_f.idx < (SELECT max(idx) FROM sex_f) AS in_slot
        FROM sex_a JOIN sex_f USING (f) JOIN train USING (uid)),
sex_c AS (SELECT l, count(*) AS n, count(*) FILTER (in_slot) AS t FROM sex_t GROUP BY l),
sex_p AS (SELECT l, t, (n + 1) / (SELECT sum(n) + count(*) FROM sex_c) AS prior FROM sex_c),
sex_s AS (SELECT v.f, p.l, CASE WHEN v.idx < d.d THEN prior * (coalesce(x.n, 0) + 1) / (t + d.d) ELSE prior END AS score
        FROM (SELECT f, idx FROM sex_f UNION ALL SELECT NULL, (SELECT max(idx) FROM sex_f)) v
        CROSS JOIN sex_p p CROSS JOIN (SELECT max(idx) AS d FROM sex_f) d
        LEFT JOIN (SELECT f, l, count(*) AS n FROM sex_t GROUP BY f, l) x ON x.f = v.f AND x.l = p.l),
sex_b AS (SELECT f, l, score / sum(score) OVER (PARTITION BY f) AS prob FROM sex_s JOIN sex_l USING (l)
        QUALIFY row_number() OVER (PARTITION BY f ORDER BY score DESC, idx) = 1),
lines AS (SELECT *, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS v FROM register_deltas),
new AS (SELECT CAST(v[1] AS BIGINT) AS uid, v FROM lines WHERE len(v) = 17 AND regexp_full_match(v[1], '[0-9]{1,18}')
        AND CAST(v[1] AS BIGINT) NOT IN (SELECT uid FROM citizens)
        QUALIFY row_number() OVER (PARTITION BY uid ORDER BY extracted_at DESC, line_no DESC, file_name DESC) = 1)
SELECT uid, c.l AS predicted_city, c.prob AS city_probability, c.l = v[12] AS city_agrees,
       g.l AS predicted_gender, g.prob AS gender_probability, g.l = v[7] AS gender_agrees
FROM new
JOIN city_b c ON c.f IS NOT DISTINCT FROM CASE WHEN v[13] IN (SELECT f FROM city_f) THEN v[13] END
JOIN sex_b g ON g.f IS NOT DISTINCT FROM CASE WHEN v[3] IN (SELECT f FROM sex_f) THEN v[3] END
WHERE regexp_full_match(split_part(v[9], '/', 3), '[0-9]{1,9}') AND 2009 - CAST(split_part(v[9], '/', 3) AS BIGINT) <= 150
