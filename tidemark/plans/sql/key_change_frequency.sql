-- How many ids have exactly n distinct changes, per changelog.
WITH t AS (
  SELECT 'PA_POLICY' AS table_name, id, p::VARCHAR AS r FROM pa_policy p WHERE id IS NOT NULL
  UNION ALL
  SELECT 'CL_CLAIM', id, c::VARCHAR FROM cl_claim c WHERE id IS NOT NULL),
per AS (SELECT table_name, id, count(DISTINCT r) AS changes FROM t GROUP BY table_name, id)
SELECT table_name, changes, count(*) AS keys FROM per GROUP BY table_name, changes
