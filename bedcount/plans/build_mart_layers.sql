SELECT 'fct_building_availability' AS model, CAST(count(*) AS BIGINT) AS row_count FROM fct_building_availability
UNION ALL SELECT 'fct_student_assignments', CAST(count(*) AS BIGINT) FROM fct_student_assignments
UNION ALL SELECT 'fct_assignments_daily', CAST(count(*) AS BIGINT) FROM fct_assignments_daily
UNION ALL SELECT 'fct_assignment_activity_daily', CAST(count(*) AS BIGINT) FROM fct_assignment_activity_daily
