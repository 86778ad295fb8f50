-- Reference SQL (DuckDB): each reading's half-hour bucket.
SELECT id, date_trunc('hour', "timestamp") + to_minutes(CAST(floor(minute("timestamp") / 30) * 30 AS BIGINT)) AS bucket FROM raw_readings
