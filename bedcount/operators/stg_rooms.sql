SELECT * FROM stg_rooms
