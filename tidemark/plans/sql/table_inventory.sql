-- Tables and views of the raw layer with exact row counts of base tables.
WITH raw AS (
  SELECT 'pa_policy' AS name, count(*) AS n FROM pa_policy
  UNION ALL SELECT 'cl_claim', count(*) FROM cl_claim
  UNION ALL SELECT 'heartbeat', count(*) FROM heartbeat),
c AS (SELECT DISTINCT table_schema, table_name, table_type, is_temporary, last_ddl
      FROM catalog_tables WHERE table_schema = 'FEED_PA_RAW')
SELECT c.table_schema, c.table_name, c.table_type, c.is_temporary,
       CASE WHEN c.table_type = 'VIEW' THEN NULL ELSE coalesce(r.n, 0) END AS row_count, c.last_ddl
FROM c LEFT JOIN raw r ON lower(c.table_name) = r.name
