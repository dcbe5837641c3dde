SELECT assignment_date, final_rows, on_time_rows, final_rows - on_time_rows AS late_rows
FROM (
    SELECT CAST(make_timestamp(epoch_us(assigned_at)) AS DATE) AS assignment_date,
           CAST(count(*) AS BIGINT) AS final_rows,
           CAST(count(*) FILTER (WHERE _ingested_at IS NOT NULL
                 AND make_timestamp(epoch_us(_ingested_at)) < CAST(CAST(make_timestamp(epoch_us(assigned_at)) AS DATE) + 2 AS TIMESTAMP)) AS BIGINT) AS on_time_rows
    FROM stg_assignments
    WHERE assigned_at IS NOT NULL
    GROUP BY 1
) AS days
