-- National ids held by more than one uid.
WITH p AS (SELECT DISTINCT uid, national_id FROM citizens WHERE national_id IS NOT NULL)
SELECT national_id, count(*) AS n_uids, list_sort(list(uid)) AS uids FROM p GROUP BY national_id HAVING count(*) >= 2
