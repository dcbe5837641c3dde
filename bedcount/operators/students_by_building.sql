SELECT building_id, CAST(count(DISTINCT student_id) AS BIGINT) AS assigned_students
FROM fct_student_assignments
GROUP BY building_id
