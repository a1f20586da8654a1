-- Given names carried by both men and women.
WITH p AS (SELECT DISTINCT uid, gender, first_name FROM citizens WHERE gender IN ('E', 'K') AND first_name IS NOT NULL),
c AS (SELECT first_name, count(*) FILTER (WHERE gender = 'E') AS males, count(*) FILTER (WHERE gender = 'K') AS females
      FROM p GROUP BY first_name)
SELECT first_name, males, females, females / (males + females) AS female_share FROM c WHERE males > 0 AND females > 0
