-- Copies per changelog: rows equal in every column, NULLs equal.
WITH t AS (
  SELECT 'PA_POLICY' AS table_name, p::VARCHAR AS r, id FROM pa_policy p
  UNION ALL
  SELECT 'CL_CLAIM', c::VARCHAR, id FROM cl_claim c),
g AS (SELECT table_name, r, any_value(id) AS id, count(*) AS n FROM t GROUP BY table_name, r)
SELECT table_name, sum(n)::BIGINT AS total_rows, count(*) AS distinct_rows, (sum(n) - count(*))::BIGINT AS extra_copies,
       count(DISTINCT CASE WHEN n > 1 THEN id END) AS ids_affected
FROM g GROUP BY table_name
