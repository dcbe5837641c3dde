SELECT total_rooms, total_beds, total_students, total_available_beds,
       CASE WHEN total_beds IS NULL OR total_beds = 0 OR total_students IS NULL THEN NULL
            ELSE (CASE WHEN (total_students < 0) <> (total_beds < 0) THEN -1 ELSE 1 END)
                 * CAST(abs(total_students * 10000) // abs(total_beds)
                        + CASE WHEN 2 * (abs(total_students * 10000) % abs(total_beds)) >= abs(total_beds) THEN 1 ELSE 0 END AS DOUBLE)
                 / 100 + 0.0 END AS occupancy_rate
FROM (
    SELECT CAST(sum(total_rooms) AS BIGINT) AS total_rooms, CAST(sum(total_beds) AS BIGINT) AS total_beds,
           CAST(sum(total_students) AS BIGINT) AS total_students,
           CAST(sum(total_available_beds) AS BIGINT) AS total_available_beds
    FROM fct_building_availability
) AS totals
