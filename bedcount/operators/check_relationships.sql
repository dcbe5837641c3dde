SELECT 'stg_rooms.building_id' AS relationship, CAST(c.building_id AS VARCHAR) AS child_value,
       CAST(count(*) AS BIGINT) AS child_rows
FROM stg_rooms c
WHERE c.building_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_buildings p WHERE p.building_id = c.building_id)
GROUP BY c.building_id
UNION ALL
SELECT 'stg_assignments.student_id', CAST(c.student_id AS VARCHAR), CAST(count(*) AS BIGINT)
FROM stg_assignments c
WHERE c.student_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_students p WHERE p.student_id = c.student_id)
GROUP BY c.student_id
UNION ALL
SELECT 'stg_assignments.room_id', c.room_id, CAST(count(*) AS BIGINT)
FROM stg_assignments c
WHERE c.room_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_rooms p WHERE p.room_id = c.room_id)
GROUP BY c.room_id
