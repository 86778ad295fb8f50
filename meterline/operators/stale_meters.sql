-- Reference SQL (DuckDB): meters in service with no reading on 2026-01-09 or later.
SELECT m.meter_id, max(r."timestamp") AS newest_reading,
       CAST(DATE '2026-01-10' - coalesce(CAST(max(r."timestamp") AS DATE), any_value(m.installed_on)) AS INTEGER) AS days_behind
FROM meter_points m LEFT JOIN raw_readings r ON r.meter_id = m.meter_id
WHERE m.removed_on IS NULL
GROUP BY m.meter_id
HAVING days_behind > 1
