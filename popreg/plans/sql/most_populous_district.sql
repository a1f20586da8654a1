-- The address district with the most residents, pooled across cities.
WITH p AS (SELECT DISTINCT uid, address_district FROM citizens WHERE address_district IS NOT NULL)
SELECT address_district AS district, count(*) AS population FROM p GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
