-- Expected raw tables (heartbeat aside) against attempted tasks of the run.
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
attempted AS (SELECT count(*) AS n FROM attempts WHERE name <> 'HEARTBEAT_COPY_TASK')
SELECT e.n AS expected, a.n AS attempted, a.n >= e.n AS complete FROM expected e, attempted a
