-- Null rows of each required column.
SELECT 'stg_buildings' AS model, 'building_id' AS column_name, CAST(count(*) FILTER (WHERE building_id IS NULL) AS BIGINT) AS null_rows FROM stg_buildings
UNION ALL
SELECT 'stg_rooms' AS model, 'room_id' AS column_name, CAST(count(*) FILTER (WHERE room_id IS NULL) AS BIGINT) AS null_rows FROM stg_rooms
UNION ALL
SELECT 'stg_rooms' AS model, 'building_id' AS column_name, CAST(count(*) FILTER (WHERE building_id IS NULL) AS BIGINT) AS null_rows FROM stg_rooms
UNION ALL
SELECT 'stg_rooms' AS model, 'num_beds' AS column_name, CAST(count(*) FILTER (WHERE num_beds IS NULL) AS BIGINT) AS null_rows FROM stg_rooms
UNION ALL
SELECT 'stg_students' AS model, 'student_id' AS column_name, CAST(count(*) FILTER (WHERE student_id IS NULL) AS BIGINT) AS null_rows FROM stg_students
UNION ALL
SELECT 'stg_assignments' AS model, 'assignment_id' AS column_name, CAST(count(*) FILTER (WHERE assignment_id IS NULL) AS BIGINT) AS null_rows FROM stg_assignments
UNION ALL
SELECT 'stg_assignments' AS model, 'student_id' AS column_name, CAST(count(*) FILTER (WHERE student_id IS NULL) AS BIGINT) AS null_rows FROM stg_assignments
UNION ALL
SELECT 'stg_assignments' AS model, 'room_id' AS column_name, CAST(count(*) FILTER (WHERE room_id IS NULL) AS BIGINT) AS null_rows FROM stg_assignments
UNION ALL
SELECT 'int_assignments_enhanced' AS model, 'assignment_id' AS column_name, CAST(count(*) FILTER (WHERE assignment_id IS NULL) AS BIGINT) AS null_rows FROM int_assignments_enhanced
UNION ALL
SELECT 'int_assignments_enhanced' AS model, 'student_id' AS column_name, CAST(count(*) FILTER (WHERE student_id IS NULL) AS BIGINT) AS null_rows FROM int_assignments_enhanced
UNION ALL
SELECT 'int_assignments_enhanced' AS model, 'student_name' AS column_name, CAST(count(*) FILTER (WHERE student_name IS NULL) AS BIGINT) AS null_rows FROM int_assignments_enhanced
UNION ALL
SELECT 'int_assignments_enhanced' AS model, 'room_id' AS column_name, CAST(count(*) FILTER (WHERE room_id IS NULL) AS BIGINT) AS null_rows FROM int_assignments_enhanced
UNION ALL
SELECT 'int_assignments_enhanced' AS model, 'building_id' AS column_name, CAST(count(*) FILTER (WHERE building_id IS NULL) AS BIGINT) AS null_rows FROM int_assignments_enhanced
UNION ALL
SELECT 'int_assignments_enhanced' AS model, 'room_number' AS column_name, CAST(count(*) FILTER (WHERE room_number IS NULL) AS BIGINT) AS null_rows FROM int_assignments_enhanced
UNION ALL
SELECT 'int_assignments_enhanced' AS model, 'num_beds' AS column_name, CAST(count(*) FILTER (WHERE num_beds IS NULL) AS BIGINT) AS null_rows FROM int_assignments_enhanced
UNION ALL
SELECT 'int_assignments_enhanced' AS model, 'building_name' AS column_name, CAST(count(*) FILTER (WHERE building_name IS NULL) AS BIGINT) AS null_rows FROM int_assignments_enhanced
UNION ALL
SELECT 'int_room_occupancy' AS model, 'building_id' AS column_name, CAST(count(*) FILTER (WHERE building_id IS NULL) AS BIGINT) AS null_rows FROM int_room_occupancy
UNION ALL
SELECT 'int_room_occupancy' AS model, 'building_name' AS column_name, CAST(count(*) FILTER (WHERE building_name IS NULL) AS BIGINT) AS null_rows FROM int_room_occupancy
UNION ALL
SELECT 'int_room_occupancy' AS model, 'room_id' AS column_name, CAST(count(*) FILTER (WHERE room_id IS NULL) AS BIGINT) AS null_rows FROM int_room_occupancy
UNION ALL
SELECT 'int_room_occupancy' AS model, 'room_number' AS column_name, CAST(count(*) FILTER (WHERE room_number IS NULL) AS BIGINT) AS null_rows FROM int_room_occupancy
UNION ALL
SELECT 'int_room_occupancy' AS model, 'num_beds' AS column_name, CAST(count(*) FILTER (WHERE num_beds IS NULL) AS BIGINT) AS null_rows FROM int_room_occupancy
UNION ALL
SELECT 'int_room_occupancy' AS model, 'current_occupancy' AS column_name, CAST(count(*) FILTER (WHERE current_occupancy IS NULL) AS BIGINT) AS null_rows FROM int_room_occupancy
UNION ALL
SELECT 'int_room_occupancy' AS model, 'available_beds' AS column_name, CAST(count(*) FILTER (WHERE available_beds IS NULL) AS BIGINT) AS null_rows FROM int_room_occupancy
UNION ALL
SELECT 'fct_building_availability' AS model, 'building_id' AS column_name, CAST(count(*) FILTER (WHERE building_id IS NULL) AS BIGINT) AS null_rows FROM fct_building_availability
UNION ALL
SELECT 'fct_building_availability' AS model, 'building_name' AS column_name, CAST(count(*) FILTER (WHERE building_name IS NULL) AS BIGINT) AS null_rows FROM fct_building_availability
UNION ALL
SELECT 'fct_building_availability' AS model, 'total_rooms' AS column_name, CAST(count(*) FILTER (WHERE total_rooms IS NULL) AS BIGINT) AS null_rows FROM fct_building_availability
UNION ALL
SELECT 'fct_building_availability' AS model, 'total_beds' AS column_name, CAST(count(*) FILTER (WHERE total_beds IS NULL) AS BIGINT) AS null_rows FROM fct_building_availability
UNION ALL
SELECT 'fct_building_availability' AS model, 'total_students' AS column_name, CAST(count(*) FILTER (WHERE total_students IS NULL) AS BIGINT) AS null_rows FROM fct_building_availability
UNION ALL
SELECT 'fct_building_availability' AS model, 'total_available_beds' AS column_name, CAST(count(*) FILTER (WHERE total_available_beds IS NULL) AS BIGINT) AS null_rows FROM fct_building_availability
UNION ALL
SELECT 'fct_student_assignments' AS model, 'assignment_id' AS column_name, CAST(count(*) FILTER (WHERE assignment_id IS NULL) AS BIGINT) AS null_rows FROM fct_student_assignments
UNION ALL
SELECT 'fct_student_assignments' AS model, 'student_id' AS column_name, CAST(count(*) FILTER (WHERE student_id IS NULL) AS BIGINT) AS null_rows FROM fct_student_assignments
UNION ALL
SELECT 'fct_student_assignments' AS model, 'student_name' AS column_name, CAST(count(*) FILTER (WHERE student_name IS NULL) AS BIGINT) AS null_rows FROM fct_student_assignments
UNION ALL
SELECT 'fct_student_assignments' AS model, 'room_id' AS column_name, CAST(count(*) FILTER (WHERE room_id IS NULL) AS BIGINT) AS null_rows FROM fct_student_assignments
UNION ALL
SELECT 'fct_student_assignments' AS model, 'building_id' AS column_name, CAST(count(*) FILTER (WHERE building_id IS NULL) AS BIGINT) AS null_rows FROM fct_student_assignments
UNION ALL
SELECT 'fct_student_assignments' AS model, 'room_number' AS column_name, CAST(count(*) FILTER (WHERE room_number IS NULL) AS BIGINT) AS null_rows FROM fct_student_assignments
UNION ALL
SELECT 'fct_student_assignments' AS model, 'num_beds' AS column_name, CAST(count(*) FILTER (WHERE num_beds IS NULL) AS BIGINT) AS null_rows FROM fct_student_assignments
UNION ALL
SELECT 'fct_student_assignments' AS model, 'building_name' AS column_name, CAST(count(*) FILTER (WHERE building_name IS NULL) AS BIGINT) AS null_rows FROM fct_student_assignments
UNION ALL
SELECT 'fct_assignment_activity_daily' AS model, 'assignment_date' AS column_name, CAST(count(*) FILTER (WHERE assignment_date IS NULL) AS BIGINT) AS null_rows FROM fct_assignment_activity_daily
UNION ALL
SELECT 'fct_assignment_activity_daily' AS model, 'assigned_students' AS column_name, CAST(count(*) FILTER (WHERE assigned_students IS NULL) AS BIGINT) AS null_rows FROM fct_assignment_activity_daily
UNION ALL
SELECT 'fct_assignment_activity_daily' AS model, 'assignment_count' AS column_name, CAST(count(*) FILTER (WHERE assignment_count IS NULL) AS BIGINT) AS null_rows FROM fct_assignment_activity_daily
UNION ALL
SELECT 'fct_assignments_daily' AS model, 'assignment_date' AS column_name, CAST(count(*) FILTER (WHERE assignment_date IS NULL) AS BIGINT) AS null_rows FROM fct_assignments_daily
UNION ALL
SELECT 'fct_assignments_daily' AS model, 'assignments' AS column_name, CAST(count(*) FILTER (WHERE assignments IS NULL) AS BIGINT) AS null_rows FROM fct_assignments_daily
