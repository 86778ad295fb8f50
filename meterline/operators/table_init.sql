-- Reference SQL (DuckDB): the raw table holds exactly the stored readings after creation.
SELECT * FROM raw_readings
