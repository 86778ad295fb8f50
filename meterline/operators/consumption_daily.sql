-- Reference SQL (DuckDB): register rise per meter-day times the billing factor; half hours without readings are filled.
WITH d AS (
    SELECT meter_id, CAST("timestamp" AS DATE) AS day,
           min("timestamp") FILTER (energy_kWh IS NOT NULL) AS first_at,
           max("timestamp") FILTER (energy_kWh IS NOT NULL) AS last_at,
           count(DISTINCT hour("timestamp") * 2 + minute("timestamp") // 30) AS n_real,
           max(hour("timestamp") * 2 + minute("timestamp") // 30) + 1 AS n_slots
    FROM raw_readings GROUP BY ALL
)
SELECT d.meter_id, d.day, first_at, last_at, (z.energy_kWh - a.energy_kWh) * m.multiplier AS energy_kWh,
       n_real < n_slots AS has_filled
FROM d LEFT JOIN raw_readings a ON a.meter_id = d.meter_id AND a."timestamp" = first_at
LEFT JOIN raw_readings z ON z.meter_id = d.meter_id AND z."timestamp" = last_at
LEFT JOIN meter_points m ON m.meter_id = d.meter_id
