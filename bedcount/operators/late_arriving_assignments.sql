SELECT CAST(make_timestamp(epoch_us(_ingested_at)) AS DATE) AS ingestion_date,
       CAST(count(*) AS BIGINT) AS ingested_rows,
       CAST(count(*) FILTER (WHERE epoch_us(_ingested_at) - epoch_us(assigned_at) > 48 * 3600000000) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE epoch_us(_ingested_at) - epoch_us(assigned_at) < 0) AS BIGINT) AS early_rows,
       CAST(max(floor((epoch_us(_ingested_at) - epoch_us(assigned_at)) / 86400000000.0)) AS BIGINT) AS max_lag_days
FROM stg_assignments
WHERE _ingested_at IS NOT NULL
GROUP BY 1
