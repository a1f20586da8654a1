-- Per log file: headers found, headers with a time and headers whose time is missing.
WITH l AS (SELECT log_file, string_split(content, chr(10)) AS lines FROM timing_logs),
x AS (SELECT log_file, lines, generate_subscripts(lines, 1) AS i FROM l),
h AS (SELECT log_file, i AS line_no,
             regexp_split_to_array(regexp_replace(lines[i], '^\s+|\s+$', '', 'g'), '\s+') AS w,
             regexp_split_to_array(regexp_replace(lines[i + 2], '^\s+|\s+$', '', 'g'), '\s+') AS b
      FROM x),
hd AS (SELECT log_file, coalesce(b[1] = 'real' AND regexp_full_match(b[2], '[0-9]+m[0-9]+(\.[0-9]*)?s'), false) AS timed
       FROM h WHERE w[1] IN ('CPU', 'GPU') AND regexp_full_match(w[4], '[+-]?[0-9]+'))
SELECT log_file, count(*) AS headers, count(*) FILTER (WHERE timed) AS timed, count(*) FILTER (WHERE NOT timed) AS missing
FROM hd GROUP BY log_file
