-- Run time of successful attempts per task, copies of an attempt counted once.
WITH runs AS (SELECT DISTINCT ON (query_id) * FROM task_runs),
d AS (SELECT upper(name) AS task, (epoch_ms(completed_time) - epoch_ms(query_start_time)) / 1000.0 AS s
      FROM runs WHERE state = 'SUCCEEDED' AND query_start_time IS NOT NULL AND completed_time IS NOT NULL)
SELECT task, count(*) AS runs, avg(s) AS avg_seconds, min(s) AS min_seconds, max(s) AS max_seconds, sum(s) AS total_seconds
FROM d GROUP BY task
