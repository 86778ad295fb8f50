-- Reference SQL (DuckDB): each registered meter's newest stored day.
SELECT m.meter_id, CAST(max(r."timestamp") AS DATE) AS latest_day
FROM (SELECT DISTINCT meter_id FROM meter_points) m LEFT JOIN raw_readings r ON r.meter_id = m.meter_id
GROUP BY m.meter_id
