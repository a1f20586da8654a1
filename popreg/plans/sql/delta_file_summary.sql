-- Per delivery: lines, accepted records, quarantined lines, updates and new persons.
WITH d AS (SELECT DISTINCT file_name, delivered_at, line_no, line FROM register_deltas),
f AS (SELECT *, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS fs FROM d),
c AS (SELECT file_name, delivered_at,
             len(fs) = 17 AND regexp_full_match(fs[1], '[0-9]{1,18}') AS ok, fs[1] AS u FROM f),
k AS (SELECT DISTINCT uid FROM citizens)
SELECT file_name, delivered_at, count(*) AS n_lines, count(*) FILTER (WHERE ok) AS accepted,
       count(*) FILTER (WHERE NOT ok) AS quarantined,
       count(*) FILTER (WHERE ok AND TRY_CAST(u AS BIGINT) IN (SELECT uid FROM k)) AS updates,
       count(*) FILTER (WHERE ok AND TRY_CAST(u AS BIGINT) NOT IN (SELECT uid FROM k)) AS new_persons
FROM c GROUP BY file_name, delivered_at
