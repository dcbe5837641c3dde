WITH over AS (
    SELECT r.room_id, r.num_beds
    FROM stg_rooms r LEFT JOIN stg_assignments a ON r.room_id = a.room_id
    GROUP BY r.room_id, r.num_beds
    HAVING count(DISTINCT a.student_id) > r.num_beds
)
SELECT o.room_id, o.num_beds, a.student_id, min(a.assigned_at) AS first_assigned_at
FROM over o JOIN stg_assignments a ON a.room_id = o.room_id
GROUP BY o.room_id, o.num_beds, a.student_id
