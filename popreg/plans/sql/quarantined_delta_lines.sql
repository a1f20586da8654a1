-- Every change line that is not a valid record, with its reason.
WITH s AS (SELECT *, regexp_replace(line, '\r$', '') AS l FROM register_deltas),
f AS (SELECT *, string_split(l, chr(9)) AS fs FROM s),
c AS (SELECT file_name, line_no, extracted_at, delivered_at, line,
             CASE WHEN l = '' THEN 'blank' WHEN starts_with(l, '#') THEN 'comment' WHEN len(fs) <> 17 THEN 'field_count'
                  WHEN fs[1] = 'uid' THEN 'header' WHEN NOT regexp_full_match(fs[1], '[0-9]{1,18}') THEN 'bad_uid' END AS reason
      FROM f)
SELECT file_name, line_no, extracted_at, delivered_at, reason, line FROM c WHERE reason IS NOT NULL
