-- Balanced or not, the number of failing tables and the three largest shortfalls.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cda_raw_table_name ORDER BY target_load_timestamp DESC) AS rn
    FROM audit_history)
  WHERE rn = 1),
v AS (
  SELECT audit_diff, cda_raw_table_name,
         row_number() OVER (ORDER BY audit_diff DESC, cda_raw_table_name) AS pos
  FROM latest
  WHERE audit_diff <> 0 AND cda_raw_table_name <> 'HEARTBEAT' AND audit_diff_percent > 0)
SELECT count(*) = 0 AS balanced, count(*) AS n_tables,
       coalesce(string_agg(cda_raw_table_name || ' audit_diff: ' || audit_diff, chr(10) ORDER BY pos)
                FILTER (WHERE pos <= 3), '') AS top_tables
FROM v
