-- Change rows whose bookkeeping would mislead the merge, by table and kind.
WITH t AS (
  SELECT 'PA_POLICY' AS table_name, id, gwcbi___operation AS op, gwcbi___seqval_hex AS seq, createtime FROM pa_policy
  UNION ALL
  SELECT 'CL_CLAIM', id, gwcbi___operation, gwcbi___seqval_hex, createtime FROM cl_claim),
k AS (
  SELECT table_name, 'NULL_ID' AS kind FROM t WHERE id IS NULL
  UNION ALL SELECT table_name, 'NULL_OPERATION' FROM t WHERE op IS NULL
  UNION ALL SELECT table_name, 'UNKNOWN_OPERATION' FROM t WHERE op IS NOT NULL AND op NOT IN (1, 2, 4)
  UNION ALL SELECT table_name, 'NULL_SEQUENCE' FROM t WHERE seq IS NULL
  UNION ALL SELECT table_name, 'LOWER_CASE_SEQUENCE' FROM t WHERE regexp_matches(seq, '[a-f]')
  UNION ALL SELECT table_name, 'NOT_HEX_SEQUENCE' FROM t WHERE seq = '' OR regexp_matches(seq, '[^0-9A-Fa-f]')
  UNION ALL SELECT table_name, 'TOO_WIDE_SEQUENCE' FROM t WHERE length(seq) > 32
  UNION ALL SELECT table_name, 'EPOCH_CREATETIME' FROM t WHERE createtime = TIMESTAMP '1970-01-01 00:00:00')
SELECT table_name, kind, count(*) AS rows FROM k GROUP BY ALL
