-- Reference SQL (DuckDB): each meter's newest row strictly before 2025-12-20 00:00.
SELECT meter_id, arg_max(id, "timestamp") AS id, max("timestamp") AS "timestamp" FROM raw_readings
WHERE "timestamp" < TIMESTAMP '2025-12-20 00:00:00' GROUP BY meter_id
