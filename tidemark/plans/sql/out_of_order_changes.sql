-- A change is out of order when a distinct change of the same id with a greater
-- padded sequence arrived strictly earlier.
WITH v AS (
  SELECT DISTINCT * FROM pa_policy WHERE id IS NOT NULL AND gwcbi___seqval_hex IS NOT NULL
)
SELECT a.id, a.gwcbi___seqval_hex, a.gwcbi___operation,
       make_timestamp(a.gwcbi___connector_ts_ms * 1000) AS arrived_at
FROM v a
WHERE EXISTS (
  SELECT 1 FROM v b
  WHERE b.id = a.id
    AND lpad(b.gwcbi___seqval_hex, 32, '0') > lpad(a.gwcbi___seqval_hex, 32, '0')
    AND b.gwcbi___connector_ts_ms < a.gwcbi___connector_ts_ms
)
