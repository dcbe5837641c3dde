SELECT room_id, CAST(count(*) AS BIGINT) AS versions, min(num_beds) AS min_beds, max(num_beds) AS max_beds
FROM (SELECT DISTINCT room_id, num_beds, has_private_bathroom, has_kitchen FROM stg_rooms) AS v
GROUP BY room_id
HAVING count(*) >= 2
