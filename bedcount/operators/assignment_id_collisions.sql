SELECT assignment_id, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT (student_id, building_id, room_number, room_id, assigned_at, _ingested_at)) AS BIGINT) AS distinct_rows
FROM stg_assignments
WHERE assignment_id IS NOT NULL
GROUP BY assignment_id
HAVING count(DISTINCT (student_id, building_id, room_number, room_id, assigned_at, _ingested_at)) >= 2
