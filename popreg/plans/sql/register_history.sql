WITH split AS (
    SELECT file_name, line_no, extracted_at, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
    FROM register_deltas
), records AS (
    SELECT DISTINCT CAST(f[1] AS BIGINT) AS uid, extracted_at, line_no, file_name, f[2:17] AS v
    FROM split WHERE len(f) = 17 AND regexp_full_match(f[1], '[0-9]{1,18}')
), winners AS (
    SELECT uid, extracted_at, v FROM records
    QUALIFY row_number() OVER (PARTITION BY uid, extracted_at ORDER BY line_no DESC, file_name DESC) = 1
), states AS (
    SELECT DISTINCT uid, CAST(NULL AS TIMESTAMPTZ) AS extracted_at,
           [national_id, first_name, last_name, mother_first, father_first, gender, birth_city, birth_date,
            reg_city, reg_district, address_city, address_district, neighborhood, street_address, door_no, misc] AS v
    FROM citizens
    UNION ALL SELECT uid, extracted_at, v FROM winners
), compared AS (
    SELECT *, lag(list_transform(v, lambda x: coalesce(x, '')))
                  OVER (PARTITION BY uid ORDER BY extracted_at NULLS FIRST) AS before
    FROM states
), versions AS (
    SELECT uid, extracted_at, v FROM compared
    WHERE before IS NULL OR before <> list_transform(v, lambda x: coalesce(x, ''))
)
SELECT uid, CAST(row_number() OVER w AS INTEGER) AS version, extracted_at AS valid_from,
       lead(extracted_at) OVER w AS valid_to,
       v[1] AS national_id, v[2] AS first_name, v[3] AS last_name, v[4] AS mother_first, v[5] AS father_first,
       v[6] AS gender, v[7] AS birth_city, v[8] AS birth_date, v[9] AS reg_city, v[10] AS reg_district,
       v[11] AS address_city, v[12] AS address_district, v[13] AS neighborhood, v[14] AS street_address,
       v[15] AS door_no, v[16] AS misc
FROM versions WINDOW w AS (PARTITION BY uid ORDER BY extracted_at NULLS FIRST)
