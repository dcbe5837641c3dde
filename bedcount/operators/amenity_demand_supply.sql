WITH combos AS (
    SELECT ac, dining, kitchen, private_bathroom
    FROM (VALUES (false), (true)) a(ac), (VALUES (false), (true)) d(dining),
         (VALUES (false), (true)) k(kitchen), (VALUES (false), (true)) p(private_bathroom)
),
wants AS (
    SELECT DISTINCT student_id, coalesce(wants_ac, false) AS ac, coalesce(wants_dining, false) AS dining,
           coalesce(wants_kitchen, false) AS kitchen, coalesce(wants_private_bathroom, false) AS private_bathroom
    FROM stg_students
),
flags AS (
    SELECT building_id, bool_or(coalesce(has_ac, false)) AS b_ac, bool_or(coalesce(has_dining, false)) AS b_dining
    FROM stg_buildings GROUP BY building_id
),
open_rooms AS (
    SELECT o.available_beds, coalesce(f.b_ac, false) AS ac, coalesce(f.b_dining, false) AS dining,
           coalesce(o.has_kitchen, false) AS kitchen, coalesce(o.has_private_bathroom, false) AS private_bathroom
    FROM int_room_occupancy o LEFT JOIN flags f ON o.building_id = f.building_id
    WHERE o.available_beds > 0
)
SELECT c.ac, c.dining, c.kitchen, c.private_bathroom,
       CAST((SELECT count(*) FROM wants w WHERE w.ac = c.ac AND w.dining = c.dining AND w.kitchen = c.kitchen
                AND w.private_bathroom = c.private_bathroom) AS BIGINT) AS students,
       CAST(coalesce((SELECT sum(r.available_beds) FROM open_rooms r WHERE r.ac = c.ac AND r.dining = c.dining
                AND r.kitchen = c.kitchen AND r.private_bathroom = c.private_bathroom), 0) AS BIGINT) AS free_beds
FROM combos c
