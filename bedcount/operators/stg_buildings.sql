SELECT * FROM stg_buildings
