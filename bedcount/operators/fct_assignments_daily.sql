SELECT * FROM fct_assignments_daily
