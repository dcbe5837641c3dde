SELECT b.building_id,
       coalesce(list_sort(list(DISTINCT b.building_name) FILTER (WHERE b.building_name IS NOT NULL)), []) AS building_names,
       CAST((SELECT count(*) FROM stg_assignments a WHERE a.building_id = b.building_id) AS BIGINT) AS placements
FROM stg_buildings b
WHERE NOT EXISTS (SELECT 1 FROM stg_rooms r WHERE r.building_id = b.building_id)
GROUP BY b.building_id
