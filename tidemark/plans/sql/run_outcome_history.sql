-- Verdict of every LOAD_ALL_RAW run, judged 20 minutes after its start.
WITH starts AS (
  SELECT DISTINCT event_timestamp AS since FROM run_log
  WHERE json_valid(log_info) AND json_type(log_info) = 'OBJECT'
    AND json_extract_string(log_info, '$.SP_NAME') = 'LOAD_ALL_RAW'),
runs AS (SELECT since, lead(since) OVER (ORDER BY since) AS next FROM starts),
rows AS (
  SELECT DISTINCT * FROM task_runs
  WHERE database_name = 'FEEDDB' AND schema_name = 'FEED_PA_RAW' AND state <> 'SCHEDULED'),
owned AS (
  SELECT r.since, t.* FROM runs r JOIN rows t
    ON timezone('UTC', t.scheduled_time) >= r.since AND (r.next IS NULL OR timezone('UTC', t.scheduled_time) < r.next)),
attempts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY since, name ORDER BY query_start_time DESC NULLS FIRST,
                                                          completed_time DESC NULLS FIRST) AS rn
    FROM owned)
  WHERE rn = 1),
expected AS (
  SELECT count(DISTINCT table_name) AS n FROM catalog_tables
  WHERE table_schema = 'FEED_PA_RAW' AND table_type = 'BASE TABLE' AND is_temporary = 'NO'
    AND table_name <> 'HEARTBEAT'),
s AS (
  SELECT r.since, count(a.name) AS n_attempts,
         count(a.name) FILTER (WHERE a.name <> 'HEARTBEAT_COPY_TASK') AS attempted,
         min(a.name) FILTER (WHERE a.state IN ('FAILED', 'FAILED_AND_AUTO_SUSPENDED')
                             AND (a.error_code IS NULL OR a.error_code NOT IN ('110000'))) AS failed_task,
         coalesce(bool_or(a.state IN ('FAILED', 'FAILED_AND_AUTO_SUSPENDED') AND a.error_code IN ('110000')), false) AS retry,
         coalesce(bool_or(a.state = 'EXECUTING'), false) AS executing
  FROM runs r LEFT JOIN attempts a ON a.since = r.since GROUP BY r.since)
SELECT s.since, s.attempted, e.n AS expected,
       CASE WHEN n_attempts = 0 THEN 'NOT_STARTED'
            WHEN failed_task IS NOT NULL THEN 'FAILED'
            WHEN retry THEN 'RETRY'
            WHEN executing OR s.attempted < e.n THEN 'RUNNING'
            ELSE 'SUCCEEDED' END AS verdict,
       failed_task
FROM s, expected e
