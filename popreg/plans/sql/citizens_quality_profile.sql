-- Nulls, empty, padded and distinct values of every snapshot column.
SELECT 'uid' AS column_name, CAST(0 AS INTEGER) AS position, count(*) AS n_rows, count(*) - count(uid) AS n_null,
       0 AS n_empty,
       0 AS n_padded,
       count(DISTINCT uid) AS n_distinct FROM citizens
UNION ALL
SELECT 'national_id' AS column_name, CAST(1 AS INTEGER) AS position, count(*) AS n_rows, count(*) - count(national_id) AS n_null,
       count(*) FILTER (WHERE national_id = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(national_id, '^[ \t\r\n]|[ \t\r\n]$')) AS n_padded,
       count(DISTINCT national_id) AS n_distinct FROM citizens
UNION ALL
SELECT 'first_name' AS column_name, CAST(2 AS INTEGER) AS position, count(*) AS n_rows, count(*) - count(first_name) AS n_null,
       count(*) FILTER (WHERE first_name = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(first_name, '^[ \t\r\n]|[ \t\r\n]$')) AS n_padded,
       count(DISTINCT first_name) AS n_distinct FROM citizens
UNION ALL
SELECT 'last_name' AS column_name, CAST(3 AS INTEGER) AS position, count(*) AS n_rows, count(*) - count(last_name) AS n_null,
       count(*) FILTER (WHERE last_name = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(last_name, '^[ \t\r\n]|[ \t\r\n]$')) AS n_padded,
       count(DISTINCT last_name) AS n_distinct FROM citizens
UNION ALL
SELECT 'mother_first' AS column_name, CAST(4 AS INTEGER) AS position, count(*) AS n_rows, count(*) - count(mother_first) AS n_null,
       count(*) FILTER (WHERE mother_first = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(mother_first, '^[ \t\r\n]|[ \t\r\n]$')) AS n_padded,
       count(DISTINCT mother_first) AS n_distinct FROM citizens
UNION ALL
SELECT 'father_first' AS column_name, CAST(5 AS INTEGER) AS position, count(*) AS n_rows, count(*) - count(father_first) AS n_null,
       count(*) FILTER (WHERE father_first = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(father_first, '^[ \t\r\n]|[ \t\r\n]$')) AS n_padded,
       count(DISTINCT father_first) AS n_distinct FROM citizens
UNION ALL
SELECT 'gender' AS column_name, CAST(6 AS INTEGER) AS position, count(*) AS n_rows, count(*) - count(gender) AS n_null,
       count(*) FILTER (WHERE gender = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(gender, '^[ \t\r\n]|[ \t\r\n]$')) AS n_padded,
       count(DISTINCT gender) AS n_distinct FROM citizens
UNION ALL
SELECT 'birth_city' AS column_name, CAST(7 AS INTEGER) AS position, count(*) AS n_rows, count(*) - count(birth_city) AS n_null,
       count(*) FILTER (WHERE birth_city = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(birth_city, '^[ \t\r\n]|[ \t\r\n]$')) AS n_padded,
       count(DISTINCT birth_city) AS n_distinct FROM citizens
UNION ALL
SELECT 'birth_date' AS column_name, CAST(8 AS INTEGER) AS position, count(*) AS n_rows, count(*) - count(birth_date) AS n_null,
       count(*) FILTER (WHERE birth_date = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(birth_date, '^[ \t\r\n]|[ \t\r\n]$')) AS n_padded,
       count(DISTINCT birth_date) AS n_distinct FROM citizens
UNION ALL
SELECT 'reg_city' AS column_name, CAST(9 AS INTEGER) AS position, count(*) AS n_rows, count(*) - count(reg_city) AS n_null,
       count(*) FILTER (WHERE reg_city = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(reg_city, '^[ \t\r\n]|[ \t\r\n]$')) AS n_padded,
       count(DISTINCT reg_city) AS n_distinct FROM citizens
UNION ALL
SELECT 'reg_district' AS column_name, CAST(10 AS INTEGER) AS position, count(*) AS n_rows, count(*) - count(reg_district) AS n_null,
       count(*) FILTER (WHERE reg_district = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(reg_district, '^[ \t\r\n]|[ \t\r\n]$')) AS n_padded,
       count(DISTINCT reg_district) AS n_distinct FROM citizens
UNION ALL
SELECT 'address_city' AS column_name, CAST(11 AS INTEGER) AS position, count(*) AS n_rows, count(*) - count(address_city) AS n_null,
       count(*) FILTER (WHERE address_city = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(address_city, '^[ \t\r\n]|[ \t\r\n]$')) AS n_padded,
       count(DISTINCT address_city) AS n_distinct FROM citizens
UNION ALL
SELECT 'address_district' AS column_name, CAST(12 AS INTEGER) AS position, count(*) AS n_rows, count(*) - count(address_district) AS n_null,
       count(*) FILTER (WHERE address_district = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(address_district, '^[ \t\r\n]|[ \t\r\n]$')) AS n_padded,
       count(DISTINCT address_district) AS n_distinct FROM citizens
UNION ALL
SELECT 'neighborhood' AS column_name, CAST(13 AS INTEGER) AS position, count(*) AS n_rows, count(*) - count(neighborhood) AS n_null,
       count(*) FILTER (WHERE neighborhood = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(neighborhood, '^[ \t\r\n]|[ \t\r\n]$')) AS n_padded,
       count(DISTINCT neighborhood) AS n_distinct FROM citizens
UNION ALL
SELECT 'street_address' AS column_name, CAST(14 AS INTEGER) AS position, count(*) AS n_rows, count(*) - count(street_address) AS n_null,
       count(*) FILTER (WHERE street_address = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(street_address, '^[ \t\r\n]|[ \t\r\n]$')) AS n_padded,
       count(DISTINCT street_address) AS n_distinct FROM citizens
UNION ALL
SELECT 'door_no' AS column_name, CAST(15 AS INTEGER) AS position, count(*) AS n_rows, count(*) - count(door_no) AS n_null,
       count(*) FILTER (WHERE door_no = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(door_no, '^[ \t\r\n]|[ \t\r\n]$')) AS n_padded,
       count(DISTINCT door_no) AS n_distinct FROM citizens
UNION ALL
SELECT 'misc' AS column_name, CAST(16 AS INTEGER) AS position, count(*) AS n_rows, count(*) - count(misc) AS n_null,
       count(*) FILTER (WHERE misc = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(misc, '^[ \t\r\n]|[ \t\r\n]$')) AS n_padded,
       count(DISTINCT misc) AS n_distinct FROM citizens
