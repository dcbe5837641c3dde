SELECT building_id, CAST(sum(n) AS BIGINT) AS staged_rows, CAST(count(*) AS BIGINT) AS versions,
       coalesce(bool_or(has_ac), false) AS resolved_ac, coalesce(bool_or(has_dining), false) AS resolved_dining
FROM (
    SELECT building_id, building_name, address, has_ac, has_dining, count(*) AS n
    FROM stg_buildings
    GROUP BY building_id, building_name, address, has_ac, has_dining
) AS v
GROUP BY building_id
