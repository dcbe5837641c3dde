SELECT student_id, CAST(count(*) AS BIGINT) AS assignment_count
FROM stg_assignments
GROUP BY student_id
HAVING count(*) > 1
