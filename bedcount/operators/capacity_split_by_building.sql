SELECT building_id, building_name, address, 'occupied' AS state, total_students AS beds FROM fct_building_availability
UNION ALL
SELECT building_id, building_name, address, 'available' AS state, total_available_beds AS beds FROM fct_building_availability
