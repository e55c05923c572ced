-- Verdict of the run started 2025-03-31 00:00 UTC, judged at 00:30 UTC.
WITH attempts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY query_start_time DESC NULLS FIRST,
                                                    completed_time DESC NULLS FIRST) AS rn
    FROM (SELECT DISTINCT * FROM task_runs
          WHERE database_name = 'FEEDDB' AND schema_name = 'FEED_PA_RAW'
            AND scheduled_time >= TIMESTAMPTZ '2025-03-31 00:00:00+00' AND state <> 'SCHEDULED'))
  WHERE rn = 1),
expected AS (
  SELECT count(DISTINCT table_name) AS n FROM catalog_tables
  WHERE table_schema = 'FEED_PA_RAW' AND table_type = 'BASE TABLE' AND is_temporary = 'NO'
    AND table_name <> 'HEARTBEAT'),
s AS (
  SELECT count(*) AS n_attempts,
         count(*) FILTER (WHERE name <> 'HEARTBEAT_COPY_TASK') AS attempted,
         min(name) FILTER (WHERE state IN ('FAILED', 'FAILED_AND_AUTO_SUSPENDED')
                           AND (error_code IS NULL OR error_code NOT IN ('110000'))) AS failed_task,
         bool_or(state IN ('FAILED', 'FAILED_AND_AUTO_SUSPENDED') AND error_code IN ('110000')) AS retry,
         bool_or(state = 'EXECUTING') AS executing
  FROM attempts),
f AS (
  SELECT s.*, s.attempted < e.n AS incomplete,
         TIMESTAMP '2025-03-31 00:30:00' > TIMESTAMP '2025-03-31 00:00:00' + INTERVAL 20 MINUTE AS late
  FROM s, expected e)
SELECT CASE WHEN n_attempts = 0 THEN 'NOT_STARTED'
            WHEN failed_task IS NOT NULL THEN 'FAILED'
            WHEN (coalesce(retry, false) OR coalesce(executing, false) OR incomplete) AND late THEN 'LONG_RUNNING'
            WHEN coalesce(retry, false) THEN 'RETRY'
            WHEN coalesce(executing, false) OR incomplete THEN 'RUNNING'
            ELSE 'SUCCEEDED' END AS verdict,
       CASE WHEN n_attempts > 0 THEN failed_task END AS failed_task
FROM f
