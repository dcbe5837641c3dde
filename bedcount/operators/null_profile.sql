SELECT 'raw_buildings' AS table_name, 'building_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE building_id IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE building_id IS NULL) / count(*) AS null_share FROM raw_buildings
UNION ALL
SELECT 'raw_buildings' AS table_name, 'name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE name IS NULL) / count(*) AS null_share FROM raw_buildings
UNION ALL
SELECT 'raw_buildings' AS table_name, 'address' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE address IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE address IS NULL) / count(*) AS null_share FROM raw_buildings
UNION ALL
SELECT 'raw_buildings' AS table_name, 'has_ac' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE has_ac IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE has_ac IS NULL) / count(*) AS null_share FROM raw_buildings
UNION ALL
SELECT 'raw_buildings' AS table_name, 'has_dining' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE has_dining IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE has_dining IS NULL) / count(*) AS null_share FROM raw_buildings
UNION ALL
SELECT 'raw_buildings' AS table_name, '_ingested_at' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE _ingested_at IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE _ingested_at IS NULL) / count(*) AS null_share FROM raw_buildings
UNION ALL
SELECT 'raw_rooms' AS table_name, 'building_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE building_id IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE building_id IS NULL) / count(*) AS null_share FROM raw_rooms
UNION ALL
SELECT 'raw_rooms' AS table_name, 'room_number' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE room_number IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE room_number IS NULL) / count(*) AS null_share FROM raw_rooms
UNION ALL
SELECT 'raw_rooms' AS table_name, 'num_beds' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE num_beds IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE num_beds IS NULL) / count(*) AS null_share FROM raw_rooms
UNION ALL
SELECT 'raw_rooms' AS table_name, 'private_bathrooms' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE private_bathrooms IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE private_bathrooms IS NULL) / count(*) AS null_share FROM raw_rooms
UNION ALL
SELECT 'raw_rooms' AS table_name, 'has_kitchen' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE has_kitchen IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE has_kitchen IS NULL) / count(*) AS null_share FROM raw_rooms
UNION ALL
SELECT 'raw_rooms' AS table_name, '_ingested_at' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE _ingested_at IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE _ingested_at IS NULL) / count(*) AS null_share FROM raw_rooms
UNION ALL
SELECT 'raw_students' AS table_name, 'student_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE student_id IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE student_id IS NULL) / count(*) AS null_share FROM raw_students
UNION ALL
SELECT 'raw_students' AS table_name, 'name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE name IS NULL) / count(*) AS null_share FROM raw_students
UNION ALL
SELECT 'raw_students' AS table_name, 'wants_ac' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE wants_ac IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE wants_ac IS NULL) / count(*) AS null_share FROM raw_students
UNION ALL
SELECT 'raw_students' AS table_name, 'wants_dining' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE wants_dining IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE wants_dining IS NULL) / count(*) AS null_share FROM raw_students
UNION ALL
SELECT 'raw_students' AS table_name, 'wants_kitchen' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE wants_kitchen IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE wants_kitchen IS NULL) / count(*) AS null_share FROM raw_students
UNION ALL
SELECT 'raw_students' AS table_name, 'wants_private_bathroom' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE wants_private_bathroom IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE wants_private_bathroom IS NULL) / count(*) AS null_share FROM raw_students
UNION ALL
SELECT 'raw_students' AS table_name, '_ingested_at' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE _ingested_at IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE _ingested_at IS NULL) / count(*) AS null_share FROM raw_students
UNION ALL
SELECT 'raw_assignments' AS table_name, 'student_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE student_id IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE student_id IS NULL) / count(*) AS null_share FROM raw_assignments
UNION ALL
SELECT 'raw_assignments' AS table_name, 'building_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE building_id IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE building_id IS NULL) / count(*) AS null_share FROM raw_assignments
UNION ALL
SELECT 'raw_assignments' AS table_name, 'room_number' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE room_number IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE room_number IS NULL) / count(*) AS null_share FROM raw_assignments
UNION ALL
SELECT 'raw_assignments' AS table_name, 'assigned_at' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE assigned_at IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE assigned_at IS NULL) / count(*) AS null_share FROM raw_assignments
UNION ALL
SELECT 'raw_assignments' AS table_name, '_ingested_at' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE _ingested_at IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE _ingested_at IS NULL) / count(*) AS null_share FROM raw_assignments
