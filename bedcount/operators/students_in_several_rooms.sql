SELECT student_id, CAST(count(DISTINCT room_id) AS BIGINT) AS rooms, min(assigned_at) AS first_assigned_at,
       max(assigned_at) AS last_assigned_at
FROM stg_assignments
GROUP BY student_id
HAVING count(DISTINCT room_id) >= 2
