SELECT b.building_id, b.building_name, b.address, b.building_occupancy_rate, k.overall_rate,
       round(b.building_occupancy_rate - k.overall_rate, 2) AS rate_gap
FROM fct_building_availability b
CROSS JOIN (
    SELECT CASE WHEN sum(total_beds) IS NULL OR sum(total_beds) = 0 OR sum(total_students) IS NULL THEN NULL
                ELSE (CASE WHEN (sum(total_students) < 0) <> (sum(total_beds) < 0) THEN -1 ELSE 1 END)
                     * CAST(abs(sum(total_students) * 10000) // abs(sum(total_beds))
                            + CASE WHEN 2 * (abs(sum(total_students) * 10000) % abs(sum(total_beds))) >= abs(sum(total_beds)) THEN 1 ELSE 0 END AS DOUBLE)
                     / 100 + 0.0 END AS overall_rate
    FROM fct_building_availability
) AS k
