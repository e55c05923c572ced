-- Changes per changelog and UTC arrival day, by operation.
WITH t AS (
  SELECT 'PA_POLICY' AS table_name, id, gwcbi___operation AS op, gwcbi___connector_ts_ms AS ts FROM pa_policy
  UNION ALL
  SELECT 'CL_CLAIM', id, gwcbi___operation, gwcbi___connector_ts_ms FROM cl_claim)
SELECT table_name, CAST(epoch_ms(ts) AS DATE) AS day, count(*) AS changes,
       count(*) FILTER (WHERE op = 2) AS inserts, count(*) FILTER (WHERE op = 4) AS updates,
       count(*) FILTER (WHERE op = 1) AS deletes, count(DISTINCT id) AS ids
FROM t GROUP BY ALL
