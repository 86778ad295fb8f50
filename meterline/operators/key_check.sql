-- Reference SQL (DuckDB): null or repeated (meter_id, timestamp) in both reading tables.
SELECT 'raw_readings' AS table_name, meter_id, "timestamp", count(*) AS n_rows FROM raw_readings
GROUP BY ALL HAVING meter_id IS NULL OR "timestamp" IS NULL OR count(*) > 1
UNION ALL
SELECT 'legacy_readings', meter_id, "timestamp", count(*) FROM legacy_readings
GROUP BY ALL HAVING meter_id IS NULL OR "timestamp" IS NULL OR count(*) > 1
