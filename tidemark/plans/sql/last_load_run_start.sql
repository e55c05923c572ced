-- Newest LOAD_ALL_RAW event at or before 2025-04-01 00:00 (key 'SP_NAME' spelled exactly).
SELECT max(event_timestamp) AS event_timestamp
FROM run_log
WHERE json_valid(log_info) AND json_type(log_info) = 'OBJECT'
  AND json_extract_string(log_info, '$.SP_NAME') = 'LOAD_ALL_RAW'
  AND event_timestamp <= TIMESTAMP '2025-04-01 00:00:00'
