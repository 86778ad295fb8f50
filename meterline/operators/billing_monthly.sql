-- Reference SQL (DuckDB): per register, the month's last value less the last one before it (or its own first).
WITH long AS (
    UNPIVOT (SELECT meter_id, "timestamp", energy_kWh, energy_bt, energy_cd, energy_td FROM raw_readings)
    ON energy_kWh, energy_bt, energy_cd, energy_td INTO NAME register VALUE reading
), months AS (
    SELECT DISTINCT meter_id, CAST(date_trunc('month', "timestamp") AS DATE) AS month FROM raw_readings
), used AS (
    SELECT s.meter_id, s.month, register,
           arg_max(reading, "timestamp") FILTER ("timestamp" >= s.month)
           - coalesce(arg_max(reading, "timestamp") FILTER ("timestamp" < s.month), arg_min(reading, "timestamp")) AS rise
    FROM months s JOIN long l ON l.meter_id = s.meter_id AND l."timestamp" < s.month + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT s.meter_id, s.month, any_value(m.customer_code) AS customer_code,
       any_value(rise * multiplier) FILTER (register = 'energy_kWh') AS energy_kWh,
       any_value(rise * multiplier) FILTER (register = 'energy_bt') AS energy_bt,
       any_value(rise * multiplier) FILTER (register = 'energy_cd') AS energy_cd,
       any_value(rise * multiplier) FILTER (register = 'energy_td') AS energy_td
FROM months s LEFT JOIN used u ON u.meter_id = s.meter_id AND u.month = s.month
LEFT JOIN meter_points m ON m.meter_id = s.meter_id
GROUP BY s.meter_id, s.month
