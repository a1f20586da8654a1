WITH p AS (SELECT DISTINCT uid, first_name, last_name, mother_first, father_first, birth_date FROM citizens
           WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND mother_first IS NOT NULL
             AND father_first IS NOT NULL AND birth_date IS NOT NULL),
r AS (SELECT uid, unnest(['first_name', 'last_name', 'mother_first', 'father_first', 'birth_date']) AS field,
             unnest([first_name, last_name, mother_first, father_first, birth_date]) AS value,
             unnest([(last_name, mother_first, father_first, birth_date), (first_name, mother_first, father_first, birth_date),
                     (first_name, last_name, father_first, birth_date), (first_name, last_name, mother_first, birth_date),
                     (first_name, last_name, mother_first, father_first)]) AS rest FROM p)
SELECT a.uid AS uid_a, b.uid AS uid_b, a.field, a.value AS value_a, b.value AS value_b
FROM r a JOIN r b ON a.field = b.field AND a.rest = b.rest AND a.uid < b.uid
-- One letter is written for each character, as the distance is counted in bytes.
WHERE a.value <> b.value AND abs(length(a.value) - length(b.value)) <= 1
  AND levenshtein(translate(a.value, 'ÇĞİÖŞÜçğıöşüâ', '0123456789+*#'), translate(b.value, 'ÇĞİÖŞÜçğıöşüâ', '0123456789+*#')) = 1
