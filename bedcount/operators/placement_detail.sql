SELECT assignment_id, student_id, student_name, building_id, building_name, room_id,
       CAST(make_timestamp(epoch_us(assigned_at)) AS DATE) AS assignment_date,
       wants_ac, has_ac, wants_dining, has_dining, wants_kitchen, has_kitchen,
       wants_private_bathroom, has_private_bathroom
FROM fct_student_assignments
WHERE building_id IN (1000)
  AND assigned_at IS NOT NULL
  AND CAST(make_timestamp(epoch_us(assigned_at)) AS DATE) BETWEEN DATE '2026-08-20' AND DATE '2026-08-24'
