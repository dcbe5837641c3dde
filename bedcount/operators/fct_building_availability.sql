SELECT * FROM fct_building_availability
