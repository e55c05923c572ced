-- Distinct keyed, sequenced changes; versions ordered by padded hex sequence.
WITH v AS (
  SELECT DISTINCT * FROM pa_policy WHERE id IS NOT NULL AND gwcbi___seqval_hex IS NOT NULL
), o AS (
  SELECT *, row_number() OVER w AS version_number,
         make_timestamp(gwcbi___payload_ts_ms * 1000) AS valid_from,
         lead(make_timestamp(gwcbi___payload_ts_ms * 1000)) OVER w AS valid_to,
         lead(1) OVER w IS NULL AS is_current
  FROM v
  WINDOW w AS (PARTITION BY id ORDER BY lpad(gwcbi___seqval_hex, 32, '0'),
               gwcbi___connector_ts_ms NULLS FIRST, gwcbi___lsn NULLS FIRST, gwcbi___tx_id NULLS FIRST,
               -- then every other column, the reverse of the current-state ranking
               id NULLS FIRST, gwcbi___operation NULLS FIRST, gwcbi___seqval NULLS FIRST, gwcbi___payload_ts_ms NULLS FIRST, policy_number NULLS FIRST, product_code NULLS FIRST, policy_status NULLS FIRST, term_premium NULLS FIRST, currency NULLS FIRST, effective_date NULLS FIRST, expiration_date NULLS FIRST, holder_name NULLS FIRST, notes NULLS FIRST, createtime NULLS FIRST, updatetime NULLS FIRST)
)
SELECT id, CAST(version_number AS INTEGER) AS version_number, gwcbi___seqval_hex, gwcbi___operation,
       policy_status, term_premium, valid_from, valid_to, is_current,
       CASE WHEN gwcbi___operation = 1 THEN 'Y' ELSE 'N' END AS etl_del_fl
FROM o
