-- Frequency-ordered vocabulary of address districts.
WITH p AS (SELECT DISTINCT uid, address_district AS f, address_city AS l, birth_date FROM citizens),
a AS (SELECT uid, f, l FROM p
      WHERE regexp_full_match(split_part(birth_date, '/', 3), '[0-9]{1,9}')
        AND 2009 - CAST(split_part(birth_date, '/', 3) AS BIGINT) <= 150
        AND f IS NOT NULL AND l IS NOT NULL),
s AS (SELECT *, CAST(('0x' || substr(md5('split:2021:' || CAST(uid AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 AS u FROM a),
r AS (SELECT uid, f, l, CASE WHEN u < 0.7 THEN 'train' WHEN u < 0.8 THEN 'valid' ELSE 'test' END AS split FROM s),
fv AS (SELECT f, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, f) - 1 AS INTEGER) AS idx FROM r GROUP BY f),
lv AS (SELECT l, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, l) - 1 AS INTEGER) AS idx FROM r GROUP BY l),
dims AS (SELECT CAST(count(*) - 1 AS INTEGER) AS d FROM fv),
tr AS (SELECT r.*, fv.idx AS fidx, lv.idx AS lidx, CASE WHEN fv.idx < (SELECT d FROM dims) THEN fv.idx END AS slot
       FROM r JOIN fv USING (f) JOIN lv USING (l) WHERE split = 'train'),
cls AS (SELECT lidx, any_value(l) AS l, count(*) AS n_c, count(slot) AS t_c FROM tr GROUP BY lidx),
tot AS (SELECT sum(n_c) AS n, count(*) AS c FROM cls),
pri AS (SELECT cls.*, (n_c + 1.0) / (tot.n + tot.c) AS prior FROM cls, tot),
cell AS (SELECT lidx, slot, count(*) AS n_cj FROM tr WHERE slot IS NOT NULL GROUP BY ALL),
sc AS (SELECT fv.f, fv.idx AS fidx, pri.lidx, pri.l,
              CASE WHEN fv.idx = (SELECT d FROM dims) THEN pri.prior
                   ELSE pri.prior * (coalesce(cell.n_cj, 0) + 1.0) / (pri.t_c + (SELECT d FROM dims)) END AS score
       FROM fv CROSS JOIN pri LEFT JOIN cell ON cell.lidx = pri.lidx AND cell.slot = fv.idx),
rk AS (SELECT *, row_number() OVER (PARTITION BY fidx ORDER BY score DESC, lidx) AS pos,
              score / sum(score) OVER (PARTITION BY fidx) AS prob FROM sc)
SELECT f AS value, n, idx FROM fv
