-- DuckDB definitions of the staging and intermediate models, used as the
-- common WITH clause of the cross-check queries in this folder.
-- trim set: space, tab, LF, VT, FF, CR, NEL, LS, PS, and the no-break spaces U+00A0, U+2007, U+202F.
stg_buildings AS (
    SELECT building_id,
           nullif(trim(name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(133) || chr(8232) || chr(8233) || chr(160) || chr(8199) || chr(8239)), '') AS building_name,
           nullif(trim(address, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(133) || chr(8232) || chr(8233) || chr(160) || chr(8199) || chr(8239)), '') AS address,
           has_ac, has_dining, _ingested_at
    FROM raw_buildings
    WHERE building_id IS NOT NULL
),
stg_rooms AS (
    SELECT building_id, room_number,
           CAST(building_id AS VARCHAR) || '-' || room_number AS room_id,
           num_beds, private_bathrooms AS has_private_bathroom, has_kitchen, _ingested_at
    FROM raw_rooms
    WHERE building_id IS NOT NULL AND room_number IS NOT NULL
),
stg_students AS (
    SELECT student_id,
           nullif(trim(name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(133) || chr(8232) || chr(8233) || chr(160) || chr(8199) || chr(8239)), '') AS student_name,
           wants_ac, wants_dining, wants_kitchen, wants_private_bathroom, _ingested_at
    FROM raw_students
    WHERE student_id IS NOT NULL
),
assignment_instants AS (
    SELECT *, epoch_us(coalesce(assigned_at, _ingested_at)) AS key_us
    FROM raw_assignments
    WHERE student_id IS NOT NULL AND building_id IS NOT NULL AND room_number IS NOT NULL
),
stg_assignments AS (
    SELECT student_id, building_id, room_number,
           CAST(building_id AS VARCHAR) || '-' || room_number AS room_id,
           assigned_at, _ingested_at,
           md5(CAST(student_id AS VARCHAR) || '|' || CAST(building_id AS VARCHAR) || '|' || room_number || '|'
               || strftime(make_timestamp(key_us), '%Y-%m-%d %H:%M:%S')
               || CASE WHEN key_us % 1000000 = 0 THEN ''
                       WHEN key_us % 1000 = 0 THEN '.' || lpad(CAST((key_us % 1000000) // 1000 AS VARCHAR), 3, '0')
                       ELSE '.' || lpad(CAST(key_us % 1000000 AS VARCHAR), 6, '0') END
               || '+00') AS assignment_id
    FROM assignment_instants
),
int_assignments_enhanced AS (
    SELECT a.assignment_id, a.student_id, s.student_name, s.wants_ac, s.wants_dining, s.wants_kitchen,
           s.wants_private_bathroom, a.room_id, a.building_id, a.room_number, r.num_beds,
           r.has_private_bathroom, r.has_kitchen, b.building_name, b.address, b.has_ac, b.has_dining,
           a.assigned_at, a._ingested_at
    FROM stg_assignments a
    LEFT JOIN stg_students s ON a.student_id = s.student_id
    LEFT JOIN stg_rooms r ON a.room_id = r.room_id
    LEFT JOIN stg_buildings b ON a.building_id = b.building_id
),
room_groups AS (
    SELECT r.building_id, b.building_name, b.address, r.room_id, r.room_number, r.num_beds,
           r.has_private_bathroom, r.has_kitchen, CAST(count(DISTINCT a.student_id) AS BIGINT) AS current_occupancy
    FROM stg_rooms r
    LEFT JOIN stg_buildings b ON r.building_id = b.building_id
    LEFT JOIN stg_assignments a ON r.room_id = a.room_id
    GROUP BY r.building_id, b.building_name, b.address, r.room_id, r.room_number, r.num_beds,
             r.has_private_bathroom, r.has_kitchen
),
int_room_occupancy AS (
    SELECT building_id, building_name, address, room_id, room_number, num_beds, has_private_bathroom,
           has_kitchen, current_occupancy, num_beds - current_occupancy AS available_beds,
           CASE WHEN num_beds IS NULL OR num_beds = 0 THEN NULL
                ELSE (CASE WHEN (num_beds < 0) THEN -1 ELSE 1 END)
                     * CAST(abs(current_occupancy * 10000) // abs(num_beds)
                            + CASE WHEN 2 * (abs(current_occupancy * 10000) % abs(num_beds)) >= abs(num_beds) THEN 1 ELSE 0 END AS DOUBLE)
                     / 100 + 0.0 END AS occupancy_rate
    FROM room_groups
),
building_groups AS (
    SELECT building_id, building_name, address,
           CAST(count(DISTINCT room_id) AS BIGINT) AS total_rooms,
           CAST(sum(num_beds) AS BIGINT) AS total_beds,
           CAST(sum(current_occupancy) AS BIGINT) AS total_students,
           CAST(sum(available_beds) AS BIGINT) AS total_available_beds,
           CAST(count(*) FILTER (WHERE has_private_bathroom) AS BIGINT) AS rooms_with_private_bathroom,
           CAST(count(*) FILTER (WHERE has_kitchen) AS BIGINT) AS rooms_with_kitchen
    FROM int_room_occupancy
    GROUP BY building_id, building_name, address
),
fct_building_availability AS (
    SELECT building_id, building_name, address, total_rooms, total_beds, total_students, total_available_beds,
           CASE WHEN total_beds IS NULL OR total_beds = 0 THEN NULL
                ELSE (CASE WHEN (total_students < 0) <> (total_beds < 0) THEN -1 ELSE 1 END)
                     * CAST(abs(total_students * 10000) // abs(total_beds)
                            + CASE WHEN 2 * (abs(total_students * 10000) % abs(total_beds)) >= abs(total_beds) THEN 1 ELSE 0 END AS DOUBLE)
                     / 100 + 0.0 END AS building_occupancy_rate,
           rooms_with_private_bathroom, rooms_with_kitchen
    FROM building_groups
),
fct_student_assignments AS (
    SELECT * FROM int_assignments_enhanced
),
fct_assignments_daily AS (
    SELECT CAST(make_timestamp(epoch_us(assigned_at)) AS DATE) AS assignment_date,
           CAST(count(*) AS BIGINT) AS assignments
    FROM fct_student_assignments
    WHERE assigned_at IS NOT NULL
    GROUP BY 1
),
fct_assignment_activity_daily AS (
    SELECT CAST(make_timestamp(epoch_us(assigned_at)) AS DATE) AS assignment_date,
           CAST(count(DISTINCT student_id) AS BIGINT) AS assigned_students,
           CAST(count(DISTINCT assignment_id) AS BIGINT) AS assignment_count
    FROM int_assignments_enhanced
    WHERE assigned_at IS NOT NULL
    GROUP BY 1
)
