WITH split AS (
    SELECT file_name, line_no, extracted_at, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
    FROM register_deltas
), records AS (
    SELECT CAST(f[1] AS BIGINT) AS uid, extracted_at, line_no, file_name, f[12] AS city
    FROM split WHERE len(f) = 17 AND regexp_full_match(f[1], '[0-9]{1,18}')
), months AS (
    SELECT unnest(generate_series(date_trunc('month', min(extracted_at)), date_trunc('month', max(extracted_at)),
                                  INTERVAL 1 MONTH)) AS month FROM records
), moments AS (
    SELECT month AS moment FROM months UNION SELECT month + INTERVAL 1 MONTH FROM months
), latest AS (
    SELECT moment, uid, city FROM moments JOIN records ON extracted_at < moment
    QUALIFY row_number() OVER (PARTITION BY moment, uid ORDER BY extracted_at DESC, line_no DESC, file_name DESC) = 1
), people AS (SELECT DISTINCT uid, coalesce(address_city, '') AS city FROM citizens
), register AS (
    SELECT moment, uid, coalesce(l.city, p.city) AS city
    FROM (SELECT moment, people.* FROM moments CROSS JOIN people) p FULL JOIN latest l USING (moment, uid)
), both_ends AS (
    SELECT m.month, a.city AS old, b.city AS new
    FROM months m JOIN register b ON b.moment = m.month + INTERVAL 1 MONTH
    LEFT JOIN register a ON a.moment = m.month AND a.uid = b.uid
), sides AS (
    SELECT month, old AS city, 1 AS opening, 0 AS registered, 0 AS moved_in, CAST(old <> new AS INT) AS moved_out, 0 AS closing
    FROM both_ends WHERE old IS NOT NULL
    UNION ALL
    SELECT month, new, 0, CAST(old IS NULL AS INT), CAST(old IS NOT NULL AND old <> new AS INT), 0, 1 FROM both_ends
)
SELECT CAST(month AS DATE) AS month, city, CAST(sum(opening) AS BIGINT) AS opening, CAST(sum(registered) AS BIGINT) AS registered,
       CAST(sum(moved_in) AS BIGINT) AS moved_in, CAST(sum(moved_out) AS BIGINT) AS moved_out, CAST(sum(closing) AS BIGINT) AS closing
FROM sides GROUP BY month, city
