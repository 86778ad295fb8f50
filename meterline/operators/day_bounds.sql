-- Reference SQL (DuckDB): each reading's day, its text, bounds and neighbours.
SELECT id, CAST("timestamp" AS DATE) AS day, strftime(CAST("timestamp" AS DATE), '%Y-%m-%d') AS day_text,
       CAST(CAST("timestamp" AS DATE) AS TIMESTAMP) AS day_from,
       CAST(CAST("timestamp" AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY AS day_to,
       CAST(CAST("timestamp" AS DATE) - INTERVAL 1 DAY AS DATE) AS prev_day,
       CAST(CAST("timestamp" AS DATE) + INTERVAL 1 DAY AS DATE) AS next_day
FROM raw_readings
