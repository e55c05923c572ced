-- Status moves between consecutive versions of each policy.
WITH v AS (
  SELECT DISTINCT * FROM pa_policy WHERE id IS NOT NULL AND gwcbi___seqval_hex IS NOT NULL),
o AS (
  SELECT lag(policy_status) OVER (
           PARTITION BY id ORDER BY lpad(gwcbi___seqval_hex, 32, '0'),
             gwcbi___connector_ts_ms NULLS FIRST, gwcbi___lsn NULLS FIRST, gwcbi___tx_id NULLS FIRST,
             -- then every other column, the reverse of the current-state ranking
             id NULLS FIRST, gwcbi___operation NULLS FIRST, gwcbi___seqval NULLS FIRST, gwcbi___payload_ts_ms NULLS FIRST,
             policy_number NULLS FIRST, product_code NULLS FIRST, policy_status NULLS FIRST, term_premium NULLS FIRST,
             currency NULLS FIRST, effective_date NULLS FIRST, expiration_date NULLS FIRST, holder_name NULLS FIRST,
             notes NULLS FIRST, createtime NULLS FIRST, updatetime NULLS FIRST) AS from_status,
         policy_status AS to_status
  FROM v)
SELECT from_status, to_status, count(*) AS transitions FROM o
WHERE from_status IS NOT NULL AND to_status IS NOT NULL GROUP BY ALL
