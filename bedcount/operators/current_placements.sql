SELECT student_id, building_id, room_number, room_id, assigned_at, assignment_id, placement_rows
FROM (
    SELECT *, count(*) OVER (PARTITION BY student_id) AS placement_rows,
           row_number() OVER (PARTITION BY student_id
                              ORDER BY assigned_at IS NOT NULL DESC, assigned_at DESC NULLS LAST,
                                       _ingested_at DESC NULLS LAST, assignment_id DESC NULLS LAST,
                                       building_id DESC, room_id DESC) AS pick
    FROM stg_assignments
) AS ranked
WHERE pick = 1
