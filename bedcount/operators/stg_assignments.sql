SELECT * FROM stg_assignments
