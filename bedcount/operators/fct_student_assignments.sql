SELECT * FROM fct_student_assignments
