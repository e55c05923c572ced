-- Policies whose winning change is a delete, with the delete's source time.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY lpad(gwcbi___seqval_hex, 32, '0') DESC NULLS FIRST,
             gwcbi___connector_ts_ms DESC NULLS LAST, gwcbi___lsn DESC NULLS LAST, gwcbi___tx_id DESC NULLS LAST) AS rn
  FROM pa_policy)
SELECT id, policy_number, epoch_ms(gwcbi___payload_ts_ms) AS deleted_at
FROM ranked WHERE rn = 1 AND gwcbi___operation = 1
