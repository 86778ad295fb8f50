-- Reference SQL (DuckDB): each meter's newest reading time in [2025-12-20, 2025-12-27).
SELECT meter_id, max("timestamp") AS max_ts FROM raw_readings
WHERE "timestamp" >= TIMESTAMP '2025-12-20 00:00:00' AND "timestamp" < TIMESTAMP '2025-12-27 00:00:00'
GROUP BY meter_id
