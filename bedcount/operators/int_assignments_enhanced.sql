SELECT * FROM int_assignments_enhanced
