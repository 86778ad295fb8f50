-- Reference SQL (DuckDB): per meter-day, slots, filled and real counts, first and last slot.
WITH d AS (
    SELECT meter_id, CAST("timestamp" AS DATE) AS day, count(DISTINCT date_trunc('hour', "timestamp") + to_minutes(CAST(floor(minute("timestamp") / 30) * 30 AS BIGINT))) AS n_real, max(date_trunc('hour', "timestamp") + to_minutes(CAST(floor(minute("timestamp") / 30) * 30 AS BIGINT))) AS last_slot
    FROM raw_readings GROUP BY ALL
)
SELECT meter_id, day,
       CAST(date_diff('minute', CAST(day AS TIMESTAMP), last_slot) / 30 + 1 AS BIGINT) AS n_slots,
       CAST(date_diff('minute', CAST(day AS TIMESTAMP), last_slot) / 30 + 1 - n_real AS BIGINT) AS n_filled,
       n_real, CAST(day AS TIMESTAMP) AS first_slot, last_slot
FROM d
