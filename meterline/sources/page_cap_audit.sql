-- Reference SQL (DuckDB): distinct responses whose body parses and whose items array
-- holds at least 1000 elements (the API's page cap).
SELECT DISTINCT response_id, meter_id, request_day,
       CAST(json_array_length(json_extract(body, '$.soLieu.items')) AS INTEGER) AS n_items
FROM api_responses
WHERE json_valid(body)
  AND json_type(json_extract(body, '$.soLieu.items')) = 'ARRAY'
  AND json_array_length(json_extract(body, '$.soLieu.items')) >= 1000
