-- Reference SQL (DuckDB): every daily slot with its half hour's earliest reading, or nulls.
WITH slots AS (
    SELECT meter_id, unnest(generate_series(CAST(d AS TIMESTAMP), max_ts, INTERVAL 30 MINUTE)) AS slot
    FROM (SELECT meter_id, CAST("timestamp" AS DATE) AS d, max("timestamp") AS max_ts FROM raw_readings GROUP BY ALL)
), winners AS (
    SELECT * FROM (SELECT meter_id, date_trunc('hour', "timestamp") + to_minutes(CAST(floor(minute("timestamp") / 30) * 30 AS BIGINT)) AS bucket, id, "timestamp",
                          row_number() OVER (PARTITION BY meter_id, date_trunc('hour', "timestamp") + to_minutes(CAST(floor(minute("timestamp") / 30) * 30 AS BIGINT)) ORDER BY "timestamp") AS rn
                   FROM raw_readings) WHERE rn = 1
)
SELECT s.meter_id, s.slot, w.id AS winner_id, w."timestamp" AS winner_timestamp
FROM slots s LEFT JOIN winners w ON s.meter_id = w.meter_id AND s.slot = w.bucket
