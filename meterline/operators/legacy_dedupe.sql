-- Reference SQL (DuckDB): the older history table with one row per key, the smallest id.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id, "timestamp" ORDER BY id) AS rn FROM legacy_readings
) WHERE rn = 1
