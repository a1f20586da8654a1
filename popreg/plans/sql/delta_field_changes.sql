-- Per register column, persons whose value the merge changed.
WITH f AS (SELECT *, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS fs FROM register_deltas),
rec AS (SELECT file_name, line_no, extracted_at, delivered_at, CAST(fs[1] AS BIGINT) AS uid, fs[2] AS national_id, fs[3] AS first_name, fs[4] AS last_name, fs[5] AS mother_first, fs[6] AS father_first, fs[7] AS gender, fs[8] AS birth_city, fs[9] AS birth_date, fs[10] AS reg_city, fs[11] AS reg_district, fs[12] AS address_city, fs[13] AS address_district, fs[14] AS neighborhood, fs[15] AS street_address, fs[16] AS door_no, fs[17] AS misc
        FROM f WHERE len(fs) = 17 AND regexp_full_match(fs[1], '[0-9]{1,18}')),
win AS (SELECT uid, national_id, first_name, last_name, mother_first, father_first, gender, birth_city, birth_date, reg_city, reg_district, address_city, address_district, neighborhood, street_address, door_no, misc FROM rec
        QUALIFY row_number() OVER (PARTITION BY uid ORDER BY extracted_at DESC, line_no DESC, file_name DESC) = 1),
snap AS (SELECT DISTINCT uid, national_id, first_name, last_name, mother_first, father_first, gender, birth_city, birth_date, reg_city, reg_district, address_city, address_district, neighborhood, street_address, door_no, misc FROM citizens)
SELECT 'national_id' AS column_name, count(*) FILTER (WHERE s.national_id IS DISTINCT FROM w.national_id) AS changed FROM snap s JOIN win w USING (uid)
UNION ALL
SELECT 'first_name' AS column_name, count(*) FILTER (WHERE s.first_name IS DISTINCT FROM w.first_name) AS changed FROM snap s JOIN win w USING (uid)
UNION ALL
SELECT 'last_name' AS column_name, count(*) FILTER (WHERE s.last_name IS DISTINCT FROM w.last_name) AS changed FROM snap s JOIN win w USING (uid)
UNION ALL
SELECT 'mother_first' AS column_name, count(*) FILTER (WHERE s.mother_first IS DISTINCT FROM w.mother_first) AS changed FROM snap s JOIN win w USING (uid)
UNION ALL
SELECT 'father_first' AS column_name, count(*) FILTER (WHERE s.father_first IS DISTINCT FROM w.father_first) AS changed FROM snap s JOIN win w USING (uid)
UNION ALL
SELECT 'gender' AS column_name, count(*) FILTER (WHERE s.gender IS DISTINCT FROM w.gender) AS changed FROM snap s JOIN win w USING (uid)
UNION ALL
SELECT 'birth_city' AS column_name, count(*) FILTER (WHERE s.birth_city IS DISTINCT FROM w.birth_city) AS changed FROM snap s JOIN win w USING (uid)
UNION ALL
SELECT 'birth_date' AS column_name, count(*) FILTER (WHERE s.birth_date IS DISTINCT FROM w.birth_date) AS changed FROM snap s JOIN win w USING (uid)
UNION ALL
SELECT 'reg_city' AS column_name, count(*) FILTER (WHERE s.reg_city IS DISTINCT FROM w.reg_city) AS changed FROM snap s JOIN win w USING (uid)
UNION ALL
SELECT 'reg_district' AS column_name, count(*) FILTER (WHERE s.reg_district IS DISTINCT FROM w.reg_district) AS changed FROM snap s JOIN win w USING (uid)
UNION ALL
SELECT 'address_city' AS column_name, count(*) FILTER (WHERE s.address_city IS DISTINCT FROM w.address_city) AS changed FROM snap s JOIN win w USING (uid)
UNION ALL
SELECT 'address_district' AS column_name, count(*) FILTER (WHERE s.address_district IS DISTINCT FROM w.address_district) AS changed FROM snap s JOIN win w USING (uid)
UNION ALL
SELECT 'neighborhood' AS column_name, count(*) FILTER (WHERE s.neighborhood IS DISTINCT FROM w.neighborhood) AS changed FROM snap s JOIN win w USING (uid)
UNION ALL
SELECT 'street_address' AS column_name, count(*) FILTER (WHERE s.street_address IS DISTINCT FROM w.street_address) AS changed FROM snap s JOIN win w USING (uid)
UNION ALL
SELECT 'door_no' AS column_name, count(*) FILTER (WHERE s.door_no IS DISTINCT FROM w.door_no) AS changed FROM snap s JOIN win w USING (uid)
UNION ALL
SELECT 'misc' AS column_name, count(*) FILTER (WHERE s.misc IS DISTINCT FROM w.misc) AS changed FROM snap s JOIN win w USING (uid)
