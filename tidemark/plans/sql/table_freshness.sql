-- Newest change and arrival per changelog against the newest heartbeat.
WITH t AS (
  SELECT 'PA_POLICY' AS table_name, max(gwcbi___payload_ts_ms) AS c, max(gwcbi___connector_ts_ms) AS a FROM pa_policy
  UNION ALL
  SELECT 'CL_CLAIM', max(gwcbi___payload_ts_ms), max(gwcbi___connector_ts_ms) FROM cl_claim),
b AS (SELECT max(createtime) AS heartbeat_at FROM heartbeat)
SELECT table_name, epoch_ms(c) AS newest_change, epoch_ms(a) AS newest_arrival, heartbeat_at,
       (epoch_ms(heartbeat_at) - a) / 60000.0 AS minutes_behind_heartbeat
FROM t, b
