SELECT table_name, row_count, distinct_rows, row_count - distinct_rows AS repeated_rows FROM (
SELECT 'raw_buildings' AS table_name, CAST((SELECT count(*) FROM raw_buildings) AS BIGINT) AS row_count, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM raw_buildings)) AS BIGINT) AS distinct_rows
UNION ALL
SELECT 'raw_rooms' AS table_name, CAST((SELECT count(*) FROM raw_rooms) AS BIGINT) AS row_count, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM raw_rooms)) AS BIGINT) AS distinct_rows
UNION ALL
SELECT 'raw_students' AS table_name, CAST((SELECT count(*) FROM raw_students) AS BIGINT) AS row_count, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM raw_students)) AS BIGINT) AS distinct_rows
UNION ALL
SELECT 'raw_assignments' AS table_name, CAST((SELECT count(*) FROM raw_assignments) AS BIGINT) AS row_count, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM raw_assignments)) AS BIGINT) AS distinct_rows
) AS counts
