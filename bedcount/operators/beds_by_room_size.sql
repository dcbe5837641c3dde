SELECT num_beds, rooms, beds, occupants, available,
       CASE WHEN beds IS NULL OR beds = 0 THEN NULL
            ELSE (CASE WHEN (occupants < 0) <> (beds < 0) THEN -1 ELSE 1 END)
                 * CAST(abs(occupants * 10000) // abs(beds)
                        + CASE WHEN 2 * (abs(occupants * 10000) % abs(beds)) >= abs(beds) THEN 1 ELSE 0 END AS DOUBLE)
                 / 100 + 0.0 END AS occupancy_rate
FROM (
    SELECT num_beds, CAST(count(DISTINCT room_id) AS BIGINT) AS rooms, CAST(sum(num_beds) AS BIGINT) AS beds,
           CAST(sum(current_occupancy) AS BIGINT) AS occupants, CAST(sum(available_beds) AS BIGINT) AS available
    FROM int_room_occupancy GROUP BY num_beds
) AS sizes
