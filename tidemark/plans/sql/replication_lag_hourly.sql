-- Lag statistics per changelog and UTC hour of change time.
WITH t AS (
  SELECT 'PA_POLICY' AS table_name, gwcbi___payload_ts_ms AS p, gwcbi___connector_ts_ms AS c FROM pa_policy
  UNION ALL
  SELECT 'CL_CLAIM', gwcbi___payload_ts_ms, gwcbi___connector_ts_ms FROM cl_claim)
SELECT table_name, date_trunc('hour', epoch_ms(p)) AS hour_start, count(*) AS changes,
       avg((c - p) / 1000.0) AS avg_lag_s, max((c - p) / 1000.0) AS max_lag_s,
       count(*) FILTER (WHERE (c - p) / 1000.0 > 3600) AS late_changes
FROM t GROUP BY ALL
