-- How many addresses hold 1, 2, 3, ... persons.
WITH p AS (SELECT DISTINCT uid, address_city, address_district, neighborhood, street_address, door_no FROM citizens
           WHERE address_city <> '' AND address_district <> '' AND neighborhood <> ''
             AND street_address <> '' AND door_no <> ''),
h AS (SELECT count(*) AS household_size FROM p
      GROUP BY address_city, address_district, neighborhood, street_address, door_no)
SELECT household_size, count(*) AS households, sum(household_size) AS persons FROM h GROUP BY household_size
