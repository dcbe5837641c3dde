WITH starts AS (
    SELECT student_id, CAST(make_timestamp(epoch_us(min(assigned_at))) AS DATE) AS start_date
    FROM stg_assignments WHERE assigned_at IS NOT NULL GROUP BY student_id
),
days AS (
    SELECT CAST(d AS DATE) AS calendar_date
    FROM (SELECT min(start_date) AS lo, max(start_date) AS hi FROM starts) b,
         generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
    WHERE b.lo IS NOT NULL
)
SELECT d.calendar_date,
       CAST((SELECT count(*) FROM starts s WHERE s.start_date = d.calendar_date) AS BIGINT) AS new_students,
       CAST((SELECT count(*) FROM starts s WHERE s.start_date <= d.calendar_date) AS BIGINT) AS placed_students
FROM days d
