WITH per_assignment AS (
    SELECT building_id, assignment_id,
           bool_or((coalesce(wants_ac, false) AND NOT coalesce(has_ac, false))
                OR (coalesce(wants_dining, false) AND NOT coalesce(has_dining, false))
                OR (coalesce(wants_kitchen, false) AND NOT coalesce(has_kitchen, false))
                OR (coalesce(wants_private_bathroom, false) AND NOT coalesce(has_private_bathroom, false))) AS unmet
    FROM int_assignments_enhanced
    GROUP BY building_id, assignment_id
),
per_building AS (
    SELECT building_id, CAST(count(assignment_id) AS BIGINT) AS placements,
           CAST(count(assignment_id) FILTER (WHERE unmet) AS BIGINT) AS unmet_placements
    FROM per_assignment GROUP BY building_id
)
SELECT building_id, placements, unmet_placements,
       CASE WHEN placements = 0 THEN NULL
            ELSE CAST(abs((placements - unmet_placements) * 10000) // placements
                      + CASE WHEN 2 * (abs((placements - unmet_placements) * 10000) % placements) >= placements THEN 1 ELSE 0 END AS DOUBLE)
                 / 100 + 0.0 END AS met_rate
FROM per_building
