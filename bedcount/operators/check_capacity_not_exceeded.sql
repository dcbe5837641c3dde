SELECT r.room_id, r.num_beds, CAST(count(DISTINCT a.student_id) AS BIGINT) AS current_occupancy
FROM stg_rooms r
LEFT JOIN stg_assignments a ON r.room_id = a.room_id
GROUP BY r.room_id, r.num_beds
HAVING count(DISTINCT a.student_id) > r.num_beds
