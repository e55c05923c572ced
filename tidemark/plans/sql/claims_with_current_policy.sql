-- Each live current claim joined to its policy's current state (deleted policies still join).
WITH claim_state AS (WITH ranked AS (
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
FROM ranked WHERE rn = 1),
policy_state AS (WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY lpad(gwcbi___seqval_hex, 32, '0') DESC NULLS FIRST,
             gwcbi___connector_ts_ms DESC NULLS LAST, gwcbi___lsn DESC NULLS LAST, gwcbi___tx_id DESC NULLS LAST,
             -- then every other column, so tied rows resolve the same way
             id DESC NULLS LAST, gwcbi___operation DESC NULLS LAST, gwcbi___seqval DESC NULLS LAST, gwcbi___payload_ts_ms DESC NULLS LAST, policy_number DESC NULLS LAST, product_code DESC NULLS LAST, policy_status DESC NULLS LAST, term_premium DESC NULLS LAST, currency DESC NULLS LAST, effective_date DESC NULLS LAST, expiration_date DESC NULLS LAST, holder_name DESC NULLS LAST, notes DESC NULLS LAST, createtime DESC NULLS LAST, updatetime DESC NULLS LAST) AS rn
  FROM pa_policy)
SELECT id, gwcbi___operation, policy_number, product_code, policy_status, term_premium, currency,
       effective_date, expiration_date, holder_name, notes, createtime, updatetime,
       CASE WHEN gwcbi___operation = 1 THEN 'Y' ELSE 'N' END AS etl_del_fl
FROM ranked WHERE rn = 1)
SELECT c.id AS claim_id, c.claim_number, c.claim_state, c.reserve_amount, c.policy_id,
       p.policy_number, p.product_code, p.etl_del_fl AS policy_deleted
FROM claim_state c LEFT JOIN policy_state p ON p.id = c.policy_id
WHERE c.id IS NOT NULL AND c.etl_del_fl = 'N'
