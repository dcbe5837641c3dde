SELECT building_id, building_name, address, total_available_beds, total_rooms, total_beds, rooms_with_kitchen,
       rooms_with_private_bathroom
FROM fct_building_availability
