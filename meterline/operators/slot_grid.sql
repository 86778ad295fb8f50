-- Reference SQL (DuckDB): the slots of each meter-day, 00:00 up to the day's last reading.
SELECT meter_id, unnest(generate_series(CAST(d AS TIMESTAMP), max_ts, INTERVAL 30 MINUTE)) AS slot
FROM (SELECT meter_id, CAST("timestamp" AS DATE) AS d, max("timestamp") AS max_ts FROM raw_readings GROUP BY ALL)
