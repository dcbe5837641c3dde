SELECT * FROM int_room_occupancy WHERE available_beds < 0
