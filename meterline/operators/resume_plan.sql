-- Reference SQL (DuckDB): days to fetch per meter, from the day before its newest stored day
-- (or 2025-12-01) through 2026-01-10.
WITH c AS (
    SELECT m.meter_id, coalesce(CAST(max(r."timestamp") AS DATE) - 1, DATE '2025-12-01') AS first_day
    FROM (SELECT DISTINCT meter_id FROM meter_points) m LEFT JOIN raw_readings r ON r.meter_id = m.meter_id
    GROUP BY m.meter_id
)
SELECT meter_id, CAST(unnest(generate_series(first_day, DATE '2026-01-10', INTERVAL 1 DAY)) AS DATE) AS day
FROM c WHERE first_day <= DATE '2026-01-10'
