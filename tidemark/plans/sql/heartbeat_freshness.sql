-- Minutes crossed from the newest beat to 2025-04-01 00:00 and whether that exceeds 20.
WITH m AS (SELECT max(createtime) AS createtime FROM heartbeat)
SELECT createtime,
       date_diff('minute', date_trunc('minute', createtime), TIMESTAMP '2025-04-01 00:00:00') AS last_updated_mins,
       coalesce(date_diff('minute', date_trunc('minute', createtime), TIMESTAMP '2025-04-01 00:00:00') > 20, true) AS is_stale
FROM m
