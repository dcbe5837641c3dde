SELECT * FROM int_room_occupancy
