SELECT * FROM stg_rooms WHERE num_beds <= 0
