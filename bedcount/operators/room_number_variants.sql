WITH pairs AS (
    SELECT building_id, room_number FROM stg_rooms
    UNION
    SELECT building_id, room_number FROM stg_assignments
),
normal AS (
    SELECT building_id, room_number,
           regexp_replace(upper(trim(room_number, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(133) || chr(8232) || chr(8233) || chr(160) || chr(8199) || chr(8239))),
                          '^0+(.)', '\1') AS normal_number
    FROM pairs
)
SELECT building_id, normal_number, CAST(count(*) AS BIGINT) AS variants,
       list_sort(list(room_number)) AS room_numbers
FROM normal
GROUP BY building_id, normal_number
HAVING count(*) >= 2
