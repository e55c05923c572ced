-- Replay of up to four polls, five minutes apart, of the run newest at 2025-04-01 00:00.
WITH start AS (
  SELECT max(event_timestamp) AS since FROM run_log
  WHERE json_valid(log_info) AND json_type(log_info) = 'OBJECT'
    AND json_extract_string(log_info, '$.SP_NAME') = 'LOAD_ALL_RAW'
    AND event_timestamp <= TIMESTAMP '2025-04-01 00:00:00'),
polls AS (
  SELECT p AS poll, since, since + p * INTERVAL 5 MINUTE AS polled_at
  FROM start, range(1, 5) t(p) WHERE since IS NOT NULL),
rows AS (
  SELECT DISTINCT * FROM task_runs WHERE database_name = 'FEEDDB' AND schema_name = 'FEED_PA_RAW'),
seen AS (
  SELECT p.poll, t.name, t.query_start_time,
         CASE WHEN t.completed_time IS NULL OR timezone('UTC', t.completed_time) > p.polled_at THEN NULL
              ELSE t.completed_time END AS completed_time,
         CASE WHEN t.query_start_time IS NULL OR timezone('UTC', t.query_start_time) > p.polled_at THEN 'SCHEDULED'
              WHEN t.completed_time IS NULL OR timezone('UTC', t.completed_time) > p.polled_at THEN 'EXECUTING'
              ELSE t.state END AS state,
         CASE WHEN t.query_start_time IS NULL OR timezone('UTC', t.query_start_time) > p.polled_at
                OR t.completed_time IS NULL OR timezone('UTC', t.completed_time) > p.polled_at THEN NULL
              ELSE t.error_code END AS error_code
  FROM polls p JOIN rows t
    ON timezone('UTC', t.scheduled_time) >= p.since AND timezone('UTC', t.scheduled_time) <= p.polled_at),
attempts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY poll, name ORDER BY query_start_time DESC NULLS FIRST,
                                                         completed_time DESC NULLS FIRST) AS rn
    FROM seen WHERE state <> 'SCHEDULED')
  WHERE rn = 1),
expected AS (
  SELECT count(DISTINCT table_name) AS n FROM catalog_tables
  WHERE table_schema = 'FEED_PA_RAW' AND table_type = 'BASE TABLE' AND is_temporary = 'NO'
    AND table_name <> 'HEARTBEAT'),
s AS (
  SELECT p.poll, p.since, p.polled_at, count(a.name) AS n_attempts,
         count(a.name) FILTER (WHERE a.name <> 'HEARTBEAT_COPY_TASK') AS attempted,
         min(a.name) FILTER (WHERE a.state IN ('FAILED', 'FAILED_AND_AUTO_SUSPENDED')
                             AND (a.error_code IS NULL OR a.error_code NOT IN ('110000'))) AS failed_task,
         coalesce(bool_or(a.state IN ('FAILED', 'FAILED_AND_AUTO_SUSPENDED') AND a.error_code IN ('110000')), false) AS retry,
         coalesce(bool_or(a.state = 'EXECUTING'), false) AS executing
  FROM polls p LEFT JOIN attempts a ON a.poll = p.poll GROUP BY p.poll, p.since, p.polled_at),
v AS (
  SELECT poll, polled_at,
         CASE WHEN n_attempts = 0 THEN 'NOT_STARTED'
              WHEN failed_task IS NOT NULL THEN 'FAILED'
              WHEN (retry OR executing OR attempted < e.n) AND polled_at > since + INTERVAL 20 MINUTE THEN 'LONG_RUNNING'
              WHEN retry THEN 'RETRY'
              WHEN executing OR attempted < e.n THEN 'RUNNING'
              ELSE 'SUCCEEDED' END AS verdict,
         failed_task
  FROM s, expected e),
w AS (
  SELECT *, coalesce(sum(CASE WHEN verdict NOT IN ('RUNNING', 'RETRY') THEN 1 ELSE 0 END)
                     OVER (ORDER BY poll ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS finals_before
  FROM v)
SELECT CAST(poll AS INTEGER) AS poll, polled_at, verdict, CASE WHEN verdict = 'FAILED' THEN failed_task END AS failed_task
FROM w WHERE finals_before = 0
