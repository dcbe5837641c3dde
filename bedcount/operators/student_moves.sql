WITH dated AS (
    SELECT * FROM stg_assignments WHERE assigned_at IS NOT NULL
),
ranked AS (
    SELECT student_id, building_id, room_id, assigned_at,
           row_number() OVER (PARTITION BY student_id ORDER BY assigned_at, _ingested_at NULLS FIRST,
                              assignment_id NULLS FIRST, building_id, room_id) AS first_pick,
           row_number() OVER (PARTITION BY student_id ORDER BY assigned_at DESC, _ingested_at DESC NULLS LAST,
                              assignment_id DESC NULLS LAST, building_id DESC, room_id DESC) AS last_pick
    FROM dated
),
rooms AS (
    SELECT student_id, CAST(count(DISTINCT room_id) AS BIGINT) AS rooms FROM dated GROUP BY student_id
),
last_elsewhere AS (
    SELECT r.student_id, min(r.last_pick) AS pick
    FROM ranked r JOIN ranked l ON l.student_id = r.student_id AND l.last_pick = 1 AND r.room_id <> l.room_id
    GROUP BY r.student_id
),
began AS (
    SELECT r.student_id, min(r.assigned_at) AS moved_at
    FROM ranked r JOIN last_elsewhere e ON e.student_id = r.student_id AND r.last_pick < e.pick
    GROUP BY r.student_id
)
SELECT f.student_id, f.building_id AS from_building_id, f.room_id AS from_room_id, f.assigned_at AS first_assigned_at,
       l.building_id AS to_building_id, l.room_id AS to_room_id, b.moved_at, r.rooms
FROM ranked f
JOIN ranked l ON l.student_id = f.student_id AND l.last_pick = 1
JOIN began b ON b.student_id = f.student_id
JOIN rooms r ON r.student_id = f.student_id
WHERE f.first_pick = 1 AND f.room_id <> l.room_id
