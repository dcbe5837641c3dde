SELECT building_id, amenity, CAST(count(DISTINCT assignment_id) AS BIGINT) AS unmet_placements
FROM (
    SELECT building_id, assignment_id, 'ac' AS amenity FROM int_assignments_enhanced
     WHERE coalesce(wants_ac, false) AND NOT coalesce(has_ac, false)
    UNION ALL
    SELECT building_id, assignment_id, 'dining' FROM int_assignments_enhanced
     WHERE coalesce(wants_dining, false) AND NOT coalesce(has_dining, false)
    UNION ALL
    SELECT building_id, assignment_id, 'kitchen' FROM int_assignments_enhanced
     WHERE coalesce(wants_kitchen, false) AND NOT coalesce(has_kitchen, false)
    UNION ALL
    SELECT building_id, assignment_id, 'private_bathroom' FROM int_assignments_enhanced
     WHERE coalesce(wants_private_bathroom, false) AND NOT coalesce(has_private_bathroom, false)
) AS gaps
WHERE assignment_id IS NOT NULL
GROUP BY building_id, amenity
