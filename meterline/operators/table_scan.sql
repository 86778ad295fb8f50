-- Reference SQL (DuckDB): raw rows in [2025-12-01, 2025-12-15).
SELECT * FROM raw_readings
WHERE "timestamp" >= TIMESTAMP '2025-12-01 00:00:00' AND "timestamp" < TIMESTAMP '2025-12-15 00:00:00'
