-- Tables whose latest audit is short by more than 0 percent (heartbeat excluded).
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cda_raw_table_name ORDER BY target_load_timestamp DESC) AS rn
    FROM audit_history)
  WHERE rn = 1)
SELECT audit_diff, cda_raw_table_name FROM latest
WHERE audit_diff <> 0 AND cda_raw_table_name <> 'HEARTBEAT' AND audit_diff_percent > 0
ORDER BY audit_diff DESC, cda_raw_table_name
