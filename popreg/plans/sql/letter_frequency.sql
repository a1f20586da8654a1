-- Occurrences of each Unicode letter across first and last names.
WITH p AS (SELECT DISTINCT uid, first_name, last_name FROM citizens),
l AS (SELECT unnest(regexp_extract_all(coalesce(first_name, '') || coalesce(last_name, ''), '\p{L}')) AS letter FROM p)
SELECT letter, count(*) AS n FROM l GROUP BY letter
