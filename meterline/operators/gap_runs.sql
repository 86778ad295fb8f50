-- Reference SQL (DuckDB): maximal runs of flagged daily slots (gaps and islands).
WITH slots AS (
    SELECT meter_id, d, unnest(generate_series(CAST(d AS TIMESTAMP), max_ts, INTERVAL 30 MINUTE)) AS slot
    FROM (SELECT meter_id, CAST("timestamp" AS DATE) AS d, max("timestamp") AS max_ts FROM raw_readings GROUP BY ALL)
), real AS (SELECT DISTINCT meter_id, date_trunc('hour', "timestamp") + to_minutes(CAST(floor(minute("timestamp") / 30) * 30 AS BIGINT)) AS bucket FROM raw_readings),
flagged AS (
    SELECT s.meter_id, s.slot FROM slots s LEFT JOIN real r ON s.meter_id = r.meter_id AND s.slot = r.bucket
    WHERE r.bucket IS NULL
), islands AS (
    SELECT meter_id, slot,
           date_diff('minute', TIMESTAMP '2000-01-01', slot) / 30
             - row_number() OVER (PARTITION BY meter_id ORDER BY slot) AS grp
    FROM flagged
)
SELECT meter_id, min(slot) AS gap_start, max(slot) AS gap_end, count(*) AS n_slots FROM islands GROUP BY meter_id, grp
