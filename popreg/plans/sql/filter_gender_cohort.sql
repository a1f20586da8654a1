-- The female cohort.
SELECT DISTINCT uid, first_name, last_name FROM citizens WHERE gender = 'K'
