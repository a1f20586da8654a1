-- Rows written per registration city when exporting the de-duplicated snapshot.
SELECT reg_city, count(DISTINCT uid) AS rows_written FROM citizens GROUP BY reg_city
