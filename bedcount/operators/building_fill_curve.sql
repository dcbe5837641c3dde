WITH starts AS (
    SELECT building_id, student_id, CAST(make_timestamp(epoch_us(min(assigned_at))) AS DATE) AS start_date
    FROM stg_assignments WHERE assigned_at IS NOT NULL GROUP BY building_id, student_id
),
per_day AS (
    SELECT building_id, start_date AS calendar_date, CAST(count(*) AS BIGINT) AS new_students
    FROM starts GROUP BY building_id, start_date
)
SELECT p.building_id, p.calendar_date, p.new_students,
       CAST((SELECT count(*) FROM starts s WHERE s.building_id = p.building_id AND s.start_date <= p.calendar_date) AS BIGINT)
           AS cumulative_students
FROM per_day p
