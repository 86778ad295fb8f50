-- Reference SQL (DuckDB): the earliest reading of each meter's half hour.
SELECT meter_id, bucket, id, "timestamp" FROM (
    SELECT meter_id, date_trunc('hour', "timestamp") + to_minutes(CAST(floor(minute("timestamp") / 30) * 30 AS BIGINT)) AS bucket, id, "timestamp",
           row_number() OVER (PARTITION BY meter_id, date_trunc('hour', "timestamp") + to_minutes(CAST(floor(minute("timestamp") / 30) * 30 AS BIGINT)) ORDER BY "timestamp") AS rn
    FROM raw_readings
) WHERE rn = 1
