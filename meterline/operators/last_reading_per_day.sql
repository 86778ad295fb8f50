-- Reference SQL (DuckDB): each meter-day's newest reading time and row count.
SELECT meter_id, CAST("timestamp" AS DATE) AS day, max("timestamp") AS max_ts, count(*) AS n_rows
FROM raw_readings GROUP BY ALL
