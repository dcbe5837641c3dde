SELECT s.student_id, s.student_name, f.registered_at
FROM (SELECT DISTINCT student_id, student_name FROM stg_students) s
JOIN (SELECT student_id, min(_ingested_at) AS registered_at FROM stg_students GROUP BY student_id) f
  ON s.student_id = f.student_id
WHERE NOT EXISTS (SELECT 1 FROM stg_assignments a WHERE a.student_id = s.student_id)
