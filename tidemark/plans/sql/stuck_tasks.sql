-- Attempts executing for more than 20 minutes at 2025-04-01 00:00 UTC.
SELECT DISTINCT query_id, name, query_start_time,
       CAST(floor((epoch_ms(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_ms(query_start_time)) / 60000.0) AS BIGINT) AS minutes_running
FROM task_runs
WHERE state = 'EXECUTING'
  AND query_start_time <= TIMESTAMPTZ '2025-04-01 00:00:00+00' - INTERVAL 20 MINUTE
