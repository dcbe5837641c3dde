-- Written as the direct theta join (every student against every open room) on purpose:
-- it restates the result independently of the mask-based plan.
WITH wants AS (
    SELECT DISTINCT student_id, coalesce(wants_ac, false) AS wants_ac, coalesce(wants_dining, false) AS wants_dining,
           coalesce(wants_kitchen, false) AS wants_kitchen,
           coalesce(wants_private_bathroom, false) AS wants_private_bathroom
    FROM stg_students
),
flags AS (
    SELECT building_id, bool_or(coalesce(has_ac, false)) AS b_ac, bool_or(coalesce(has_dining, false)) AS b_dining
    FROM stg_buildings GROUP BY building_id
),
open_rooms AS (
    SELECT o.room_id, o.available_beds, coalesce(f.b_ac, false) AS ac, coalesce(f.b_dining, false) AS dining,
           coalesce(o.has_kitchen, false) AS kitchen, coalesce(o.has_private_bathroom, false) AS bathroom
    FROM int_room_occupancy o LEFT JOIN flags f ON o.building_id = f.building_id
    WHERE o.available_beds > 0
)
SELECT w.student_id, w.wants_ac, w.wants_dining, w.wants_kitchen, w.wants_private_bathroom,
       CAST(count(DISTINCT r.room_id) AS BIGINT) AS matching_rooms,
       CAST(coalesce(sum(r.available_beds), 0) AS BIGINT) AS matching_free_beds
FROM wants w
LEFT JOIN open_rooms r
  ON (NOT w.wants_ac OR r.ac) AND (NOT w.wants_dining OR r.dining)
 AND (NOT w.wants_kitchen OR r.kitchen) AND (NOT w.wants_private_bathroom OR r.bathroom)
GROUP BY w.student_id, w.wants_ac, w.wants_dining, w.wants_kitchen, w.wants_private_bathroom
