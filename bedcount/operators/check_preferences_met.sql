SELECT assignment_id, student_id, room_id
FROM int_assignments_enhanced
WHERE (coalesce(wants_ac, false) AND NOT coalesce(has_ac, false))
   OR (coalesce(wants_dining, false) AND NOT coalesce(has_dining, false))
   OR (coalesce(wants_kitchen, false) AND NOT coalesce(has_kitchen, false))
   OR (coalesce(wants_private_bathroom, false) AND NOT coalesce(has_private_bathroom, false))
