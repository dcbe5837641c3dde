SELECT building_id, building_name, room_id, room_number, num_beds, current_occupancy, available_beds,
       has_private_bathroom, has_kitchen
FROM int_room_occupancy
WHERE available_beds > 0
