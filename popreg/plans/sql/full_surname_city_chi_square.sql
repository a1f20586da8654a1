-- Chi-square test of registration city against surname over all persons and every cell.
WITH RECURSIVE p AS (SELECT DISTINCT uid, reg_city, last_name FROM citizens WHERE reg_city IS NOT NULL AND last_name IS NOT NULL),
cc AS (SELECT reg_city AS a, last_name AS b, CAST(count(*) AS DOUBLE) AS o FROM p GROUP BY ALL),
r AS (SELECT a, sum(o) AS rt FROM cc GROUP BY a),
c AS (SELECT b, sum(o) AS ct FROM cc GROUP BY b),
t AS (SELECT sum(o) AS n, count(DISTINCT coalesce(a, chr(0) || 'null')) AS na,
             count(DISTINCT coalesce(b, chr(0) || 'null')) AS nb FROM cc),
s AS (SELECT sum(o * o / (r.rt * c.ct)) AS s FROM cc JOIN r ON cc.a IS NOT DISTINCT FROM r.a
      JOIN c ON cc.b IS NOT DISTINCT FROM c.b),
st AS (SELECT CAST(t.n AS BIGINT) AS n, t.na, t.nb, greatest(t.n * s.s - t.n, 0.0) AS statistic,
              CAST((t.na - 1) * (t.nb - 1) AS BIGINT) AS dof FROM t, s),
g AS (SELECT n, statistic, dof, dof / 2.0 AS ga, statistic / 2.0 AS gx FROM st),
ser(k, term, total) AS (
  SELECT 0, 1.0 / ga, 1.0 / ga FROM g WHERE dof > 0 AND gx > 0 AND gx < ga + 1
  UNION ALL
  SELECT k + 1, term * gx / (ga + k + 1), total + term * gx / (ga + k + 1) FROM ser, g
  WHERE k < 200000 AND term >= total * 1e-17
),
cf(k, b, c, d, h, dl) AS (
  SELECT 0, gx + 1 - ga, CAST(1e300 AS DOUBLE), 1.0 / (gx + 1 - ga), 1.0 / (gx + 1 - ga), CAST(0.0 AS DOUBLE)
  FROM g WHERE dof > 0 AND gx >= ga + 1
  UNION ALL
  SELECT k + 1, b + 2,
         CASE WHEN abs((b + 2) + (-(k + 1) * ((k + 1) - ga)) / c) < 1e-300 THEN 1e-300
              ELSE (b + 2) + (-(k + 1) * ((k + 1) - ga)) / c END,
         1.0 / CASE WHEN abs((-(k + 1) * ((k + 1) - ga)) * d + (b + 2)) < 1e-300 THEN 1e-300
                    ELSE (-(k + 1) * ((k + 1) - ga)) * d + (b + 2) END,
         h * (1.0 / CASE WHEN abs((-(k + 1) * ((k + 1) - ga)) * d + (b + 2)) < 1e-300 THEN 1e-300
                         ELSE (-(k + 1) * ((k + 1) - ga)) * d + (b + 2) END)
           * CASE WHEN abs((b + 2) + (-(k + 1) * ((k + 1) - ga)) / c) < 1e-300 THEN 1e-300
                  ELSE (b + 2) + (-(k + 1) * ((k + 1) - ga)) / c END,
         (1.0 / CASE WHEN abs((-(k + 1) * ((k + 1) - ga)) * d + (b + 2)) < 1e-300 THEN 1e-300
                     ELSE (-(k + 1) * ((k + 1) - ga)) * d + (b + 2) END)
           * CASE WHEN abs((b + 2) + (-(k + 1) * ((k + 1) - ga)) / c) < 1e-300 THEN 1e-300
                  ELSE (b + 2) + (-(k + 1) * ((k + 1) - ga)) / c END
  FROM cf, g WHERE k < 200000 AND (k = 0 OR abs(dl - 1) >= 1e-16)
),
pv AS (
  SELECT CASE
    WHEN dof <= 0 THEN 1.0
    WHEN gx <= 0 THEN 1.0
    WHEN gx < ga + 1 THEN 1 - (SELECT total FROM ser ORDER BY k DESC LIMIT 1) * exp(-gx + ga * ln(gx) - lgamma(ga))
    ELSE exp(-gx + ga * ln(gx) - lgamma(ga)) * (SELECT h FROM cf ORDER BY k DESC LIMIT 1)
  END AS p_value FROM g
)
SELECT st.n, CAST(st.na AS BIGINT) AS n_cities, CAST(st.nb AS BIGINT) AS n_surnames, st.statistic, st.dof, pv.p_value
FROM st, pv
