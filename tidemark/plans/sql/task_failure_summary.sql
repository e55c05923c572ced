-- Failed attempts per task and error code, copies of an attempt counted once.
WITH runs AS (SELECT DISTINCT ON (query_id) * FROM task_runs)
SELECT upper(name) AS task, error_code, count(*) AS failures,
       min(scheduled_time) AS first_failure, max(scheduled_time) AS last_failure
FROM runs WHERE state IN ('FAILED', 'FAILED_AND_AUTO_SUSPENDED') GROUP BY ALL
