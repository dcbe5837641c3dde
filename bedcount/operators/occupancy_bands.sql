SELECT building_id, building_name, address, building_occupancy_rate,
       CASE WHEN building_occupancy_rate IS NULL THEN 'unknown'
            WHEN building_occupancy_rate >= 90 THEN 'nearly_full'
            WHEN building_occupancy_rate < 50 THEN 'largely_free'
            ELSE 'normal' END AS band
FROM fct_building_availability
