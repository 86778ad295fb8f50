-- Reference SQL (DuckDB): energy registers times each meter's billing factor.
SELECT r.id, r.meter_id, r."timestamp",
       r.energy_kWh * m.multiplier AS energy_kWh, r.energy_bt * m.multiplier AS energy_bt,
       r.energy_cd * m.multiplier AS energy_cd, r.energy_td * m.multiplier AS energy_td
FROM raw_readings r LEFT JOIN meter_points m ON r.meter_id = m.meter_id
