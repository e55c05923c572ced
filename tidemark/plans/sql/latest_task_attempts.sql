-- Newest attempt per task name since 2025-03-31 00:00 UTC (NULL times rank first).
WITH attempts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY query_start_time DESC NULLS FIRST,
                                                    completed_time DESC NULLS FIRST) AS rn
    FROM (SELECT DISTINCT * FROM task_runs
          WHERE database_name = 'FEEDDB' AND schema_name = 'FEED_PA_RAW'
            AND scheduled_time >= TIMESTAMPTZ '2025-03-31 00:00:00+00' AND state <> 'SCHEDULED'))
  WHERE rn = 1)
SELECT name, state, error_code, error_message, query_start_time, completed_time FROM attempts
