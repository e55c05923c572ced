-- The newest audit row of each table.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY cda_raw_table_name ORDER BY target_load_timestamp DESC) AS rn
  FROM audit_history)
WHERE rn = 1
