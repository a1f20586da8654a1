-- uids held by more than one row.
SELECT uid, count(*) AS copies, count(DISTINCT (national_id, first_name, last_name, mother_first, father_first, gender,
  birth_city, birth_date, reg_city, reg_district, address_city, address_district, neighborhood, street_address,
  door_no, misc)) = 1 AS identical
FROM citizens GROUP BY uid HAVING count(*) >= 2
