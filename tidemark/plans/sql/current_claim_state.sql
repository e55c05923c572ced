-- Newest change per claim id by zero-padded hex sequence (NULL first),
-- bookkeeping dropped, soft-delete flag added.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY lpad(gwcbi___seqval_hex, 32, '0') DESC NULLS FIRST,
             gwcbi___connector_ts_ms DESC NULLS LAST, gwcbi___lsn DESC NULLS LAST, gwcbi___tx_id DESC NULLS LAST,
             -- then every other column, so tied rows resolve the same way
             id DESC NULLS LAST, gwcbi___operation DESC NULLS LAST, gwcbi___seqval DESC NULLS LAST, gwcbi___payload_ts_ms DESC NULLS LAST, claim_number DESC NULLS LAST, policy_id DESC NULLS LAST, loss_date DESC NULLS LAST, loss_cause DESC NULLS LAST, claim_state DESC NULLS LAST, reserve_amount DESC NULLS LAST, adjuster_note DESC NULLS LAST, createtime DESC NULLS LAST, updatetime DESC NULLS LAST) AS rn
  FROM cl_claim)
SELECT id, gwcbi___operation, claim_number, policy_id, loss_date, loss_cause, claim_state, reserve_amount,
       adjuster_note, createtime, updatetime,
       CASE WHEN gwcbi___operation = 1 THEN 'Y' ELSE 'N' END AS etl_del_fl
FROM ranked WHERE rn = 1
