-- Reference SQL (DuckDB): a daily slot is flagged when its half hour holds no reading.
WITH slots AS (
    SELECT meter_id, unnest(generate_series(CAST(d AS TIMESTAMP), max_ts, INTERVAL 30 MINUTE)) AS slot
    FROM (SELECT meter_id, CAST("timestamp" AS DATE) AS d, max("timestamp") AS max_ts FROM raw_readings GROUP BY ALL)
)
SELECT s.meter_id, s.slot AS "timestamp",
       NOT EXISTS (SELECT 1 FROM raw_readings r WHERE r.meter_id = s.meter_id
                   AND r."timestamp" >= s.slot AND r."timestamp" < s.slot + INTERVAL 30 MINUTE) AS Is_Interpolated
FROM slots s
