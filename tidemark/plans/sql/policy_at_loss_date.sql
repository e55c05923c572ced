-- Per live claim, the greatest sequence among its policy's changes up to the end of the day of loss.
WITH claims AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY lpad(gwcbi___seqval_hex, 32, '0') DESC NULLS FIRST,
                   gwcbi___connector_ts_ms DESC, gwcbi___lsn DESC, gwcbi___tx_id DESC) AS rn FROM cl_claim)
  WHERE rn = 1 AND id IS NOT NULL AND gwcbi___operation IS DISTINCT FROM 1),
versions AS (
  SELECT c.id AS claim, p.*, row_number() OVER (PARTITION BY c.id ORDER BY lpad(p.gwcbi___seqval_hex, 32, '0') DESC NULLS FIRST,
           p.gwcbi___connector_ts_ms DESC, p.gwcbi___lsn DESC, p.gwcbi___tx_id DESC) AS rn
  FROM claims c JOIN pa_policy p ON p.id = c.policy_id AND CAST(epoch_ms(p.gwcbi___payload_ts_ms) AS DATE) <= c.loss_date)
SELECT c.id AS claim_id, c.claim_number, c.loss_date, c.policy_id, v.policy_number, v.policy_status, v.term_premium,
       v.effective_date, v.expiration_date,
       CASE WHEN v.claim IS NULL THEN NULL WHEN v.gwcbi___operation = 1 THEN 'Y' ELSE 'N' END AS policy_deleted
FROM claims c LEFT JOIN versions v ON v.claim = c.id AND v.rn = 1
