-- Repeated values of each declared unique key.
SELECT 'stg_buildings' AS model, 'building_id' AS column_name, CAST(building_id AS VARCHAR) AS repeated_value, CAST(count(*) AS BIGINT) AS occurrences FROM stg_buildings WHERE building_id IS NOT NULL GROUP BY building_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_rooms' AS model, 'room_id' AS column_name, CAST(room_id AS VARCHAR) AS repeated_value, CAST(count(*) AS BIGINT) AS occurrences FROM stg_rooms WHERE room_id IS NOT NULL GROUP BY room_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_students' AS model, 'student_id' AS column_name, CAST(student_id AS VARCHAR) AS repeated_value, CAST(count(*) AS BIGINT) AS occurrences FROM stg_students WHERE student_id IS NOT NULL GROUP BY student_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_assignments' AS model, 'assignment_id' AS column_name, CAST(assignment_id AS VARCHAR) AS repeated_value, CAST(count(*) AS BIGINT) AS occurrences FROM stg_assignments WHERE assignment_id IS NOT NULL GROUP BY assignment_id HAVING count(*) > 1
UNION ALL
SELECT 'int_assignments_enhanced' AS model, 'assignment_id' AS column_name, CAST(assignment_id AS VARCHAR) AS repeated_value, CAST(count(*) AS BIGINT) AS occurrences FROM int_assignments_enhanced WHERE assignment_id IS NOT NULL GROUP BY assignment_id HAVING count(*) > 1
UNION ALL
SELECT 'int_room_occupancy' AS model, 'room_id' AS column_name, CAST(room_id AS VARCHAR) AS repeated_value, CAST(count(*) AS BIGINT) AS occurrences FROM int_room_occupancy WHERE room_id IS NOT NULL GROUP BY room_id HAVING count(*) > 1
UNION ALL
SELECT 'fct_building_availability' AS model, 'building_id' AS column_name, CAST(building_id AS VARCHAR) AS repeated_value, CAST(count(*) AS BIGINT) AS occurrences FROM fct_building_availability WHERE building_id IS NOT NULL GROUP BY building_id HAVING count(*) > 1
UNION ALL
SELECT 'fct_student_assignments' AS model, 'assignment_id' AS column_name, CAST(assignment_id AS VARCHAR) AS repeated_value, CAST(count(*) AS BIGINT) AS occurrences FROM fct_student_assignments WHERE assignment_id IS NOT NULL GROUP BY assignment_id HAVING count(*) > 1
UNION ALL
SELECT 'fct_assignment_activity_daily' AS model, 'assignment_date' AS column_name, CAST(assignment_date AS VARCHAR) AS repeated_value, CAST(count(*) AS BIGINT) AS occurrences FROM fct_assignment_activity_daily WHERE assignment_date IS NOT NULL GROUP BY assignment_date HAVING count(*) > 1
UNION ALL
SELECT 'fct_assignments_daily' AS model, 'assignment_date' AS column_name, CAST(assignment_date AS VARCHAR) AS repeated_value, CAST(count(*) AS BIGINT) AS occurrences FROM fct_assignments_daily WHERE assignment_date IS NOT NULL GROUP BY assignment_date HAVING count(*) > 1
