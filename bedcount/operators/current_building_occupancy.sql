WITH latest AS (
    SELECT student_id, building_id,
           row_number() OVER (PARTITION BY student_id
                              ORDER BY assigned_at IS NOT NULL DESC, assigned_at DESC NULLS LAST,
                                       _ingested_at DESC NULLS LAST, assignment_id DESC NULLS LAST,
                                       building_id DESC, room_id DESC) AS pick
    FROM stg_assignments
),
ever AS (
    SELECT building_id, CAST(count(DISTINCT student_id) AS BIGINT) AS ever_placed_students
    FROM stg_assignments GROUP BY building_id
),
now AS (
    SELECT building_id, CAST(count(*) AS BIGINT) AS current_students FROM latest WHERE pick = 1 GROUP BY building_id
)
SELECT e.building_id, coalesce(n.current_students, 0) AS current_students, e.ever_placed_students,
       e.ever_placed_students - coalesce(n.current_students, 0) AS moved_away_students
FROM ever e LEFT JOIN now n ON e.building_id = n.building_id
