SELECT * FROM (
    SELECT a.assignment_id, a.student_id, a.building_id, a.room_id,
           NOT EXISTS (SELECT 1 FROM stg_students s WHERE s.student_id = a.student_id) AS missing_student,
           NOT EXISTS (SELECT 1 FROM stg_rooms r WHERE r.room_id = a.room_id) AS missing_room,
           NOT EXISTS (SELECT 1 FROM stg_buildings b WHERE b.building_id = a.building_id) AS missing_building
    FROM stg_assignments a
) AS flagged
WHERE missing_student OR missing_room OR missing_building
