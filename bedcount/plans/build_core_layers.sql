SELECT 'stg_buildings' AS model, CAST(count(*) AS BIGINT) AS row_count FROM stg_buildings
UNION ALL SELECT 'stg_rooms', CAST(count(*) AS BIGINT) FROM stg_rooms
UNION ALL SELECT 'stg_students', CAST(count(*) AS BIGINT) FROM stg_students
UNION ALL SELECT 'stg_assignments', CAST(count(*) AS BIGINT) FROM stg_assignments
UNION ALL SELECT 'int_assignments_enhanced', CAST(count(*) AS BIGINT) FROM int_assignments_enhanced
UNION ALL SELECT 'int_room_occupancy', CAST(count(*) AS BIGINT) FROM int_room_occupancy
