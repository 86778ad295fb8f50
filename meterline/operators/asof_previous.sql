-- Reference SQL (DuckDB): every daily slot with the meter's latest reading strictly before it.
WITH slots AS (
    SELECT meter_id, unnest(generate_series(CAST(d AS TIMESTAMP), max_ts, INTERVAL 30 MINUTE)) AS slot
    FROM (SELECT meter_id, CAST("timestamp" AS DATE) AS d, max("timestamp") AS max_ts FROM raw_readings GROUP BY ALL)
)
SELECT s.meter_id, s.slot, p.id AS prev_id, p."timestamp" AS prev_timestamp
FROM slots s ASOF LEFT JOIN raw_readings p ON s.meter_id = p.meter_id AND s.slot > p."timestamp"
