-- Gaps between beats and the silence before 1 April, with the load runs whose attempts they overlap.
WITH beats AS (SELECT DISTINCT createtime AS s FROM heartbeat WHERE createtime <= TIMESTAMP '2025-04-01 00:00:00'
               UNION SELECT TIMESTAMP '2025-04-01 00:00:00'),
outages AS (SELECT * FROM (SELECT s, lead(s) OVER (ORDER BY s) AS e FROM beats) WHERE (epoch_us(e) - epoch_us(s)) / 60000000.0 > 20),
starts AS (
  SELECT DISTINCT event_timestamp AS since FROM run_log
  WHERE json_valid(log_info) AND json_type(log_info) = 'OBJECT' AND json_extract_string(log_info, '$.SP_NAME') = 'LOAD_ALL_RAW'),
runs AS (SELECT since, lead(since) OVER (ORDER BY since) AS next FROM starts),
attempts AS (
  SELECT r.since, t.state, timezone('UTC', query_start_time) AS s, timezone('UTC', coalesce(completed_time, query_start_time)) AS e
  FROM runs r JOIN task_runs t ON timezone('UTC', scheduled_time) >= r.since AND (r.next IS NULL OR timezone('UTC', scheduled_time) < r.next)
  WHERE database_name = 'FEEDDB' AND schema_name = 'FEED_PA_RAW' AND query_start_time IS NOT NULL)
SELECT o.s AS outage_start, o.e AS outage_end, (epoch_us(o.e) - epoch_us(o.s)) / 60000000.0 AS outage_minutes,
       count(DISTINCT a.since) AS load_runs, count(DISTINCT a.since) FILTER (WHERE a.state = 'SUCCEEDED') AS succeeded_runs,
       CASE WHEN count(*) FILTER (WHERE a.state = 'SUCCEEDED') > 0 THEN 'FEED_STOP' ELSE 'LOAD_STOP' END AS cause
FROM outages o LEFT JOIN attempts a ON a.s <= o.e AND a.e >= o.s GROUP BY o.s, o.e
