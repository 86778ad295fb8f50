-- Reference SQL (DuckDB) for the daily regular series over raw_readings.
-- Each meter-day with readings gets slots from 00:00 every 30 minutes up to its
-- last reading; a slot's winner is the earliest reading of its half hour; prev is
-- the meter's latest reading strictly before the slot (an as-of join, any age).
WITH b AS (
    SELECT *, date_trunc('hour', "timestamp")
              + to_minutes(CAST(floor(minute("timestamp") / 30) * 30 AS BIGINT)) AS bucket
    FROM raw_readings
),
days AS (
    SELECT meter_id, CAST("timestamp" AS DATE) AS d, max("timestamp") AS max_ts
    FROM raw_readings GROUP BY ALL
),
slots AS (
    SELECT meter_id, unnest(generate_series(CAST(d AS TIMESTAMP), max_ts, INTERVAL 30 MINUTE)) AS slot
    FROM days
),
winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY meter_id, bucket ORDER BY "timestamp") AS rn FROM b
    ) WHERE rn = 1
),
joined AS (
    SELECT s.meter_id, s.slot, w.id AS w_id,
           w.voltage_AB AS w_voltage_AB, w.voltage_BC AS w_voltage_BC, w.voltage_CA AS w_voltage_CA,
           w.voltage_LL_avg AS w_voltage_LL_avg, w.voltage_AN AS w_voltage_AN, w.voltage_BN AS w_voltage_BN,
           w.voltage_CN AS w_voltage_CN, w.voltage_LN_avg AS w_voltage_LN_avg, w.current_A AS w_current_A,
           w.current_B AS w_current_B, w.current_C AS w_current_C, w.current_avg AS w_current_avg,
           w.power_A AS w_power_A, w.power_B AS w_power_B, w.power_C AS w_power_C,
           w.power_total AS w_power_total, w.power_factor AS w_power_factor, w.energy_kWh AS w_energy_kWh,
           w.energy_bt AS w_energy_bt, w.energy_cd AS w_energy_cd, w.energy_td AS w_energy_td
    FROM slots s LEFT JOIN winners w ON s.meter_id = w.meter_id AND s.slot = w.bucket
)
SELECT j.meter_id, j.slot AS "timestamp",
    round(coalesce(w_voltage_AB, p.voltage_AB), 2) AS voltage_AB,
    round(coalesce(w_voltage_BC, p.voltage_BC), 2) AS voltage_BC,
    round(coalesce(w_voltage_CA, p.voltage_CA), 2) AS voltage_CA,
    round(coalesce(w_voltage_LL_avg, p.voltage_LL_avg), 2) AS voltage_LL_avg,
    round(coalesce(w_voltage_AN, p.voltage_AN), 2) AS voltage_AN,
    round(coalesce(w_voltage_BN, p.voltage_BN), 2) AS voltage_BN,
    round(coalesce(w_voltage_CN, p.voltage_CN), 2) AS voltage_CN,
    round(coalesce(w_voltage_LN_avg, p.voltage_LN_avg), 2) AS voltage_LN_avg,
    round(coalesce(w_current_A, p.current_A), 2) AS current_A,
    round(coalesce(w_current_B, p.current_B), 2) AS current_B,
    round(coalesce(w_current_C, p.current_C), 2) AS current_C,
    round(coalesce(w_current_avg, p.current_avg), 2) AS current_avg,
    round(coalesce(w_power_A, p.power_A), 2) AS power_A,
    round(coalesce(w_power_B, p.power_B), 2) AS power_B,
    round(coalesce(w_power_C, p.power_C), 2) AS power_C,
    round(coalesce(w_power_total, p.power_total), 2) AS power_total,
    round(coalesce(w_power_factor, p.power_factor), 2) AS power_factor,
    round(coalesce(w_energy_kWh, p.energy_kWh), 2) AS energy_kWh,
    round(coalesce(w_energy_bt, p.energy_bt), 2) AS energy_bt,
    round(coalesce(w_energy_cd, p.energy_cd), 2) AS energy_cd,
    round(coalesce(w_energy_td, p.energy_td), 2) AS energy_td,
    j.w_id IS NULL AS Is_Interpolated,
    TIMESTAMP '2026-01-10 07:00:00' AS created_at
FROM joined j
ASOF LEFT JOIN raw_readings p ON j.meter_id = p.meter_id AND j.slot > p."timestamp"
