-- The whole newest raw policy change per id, all columns kept.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY lpad(gwcbi___seqval_hex, 32, '0') DESC NULLS FIRST,
             gwcbi___connector_ts_ms DESC NULLS LAST, gwcbi___lsn DESC NULLS LAST, gwcbi___tx_id DESC NULLS LAST,
             -- then every other column, so tied rows resolve the same way
             id DESC NULLS LAST, gwcbi___operation DESC NULLS LAST, gwcbi___seqval DESC NULLS LAST, gwcbi___payload_ts_ms DESC NULLS LAST, policy_number DESC NULLS LAST, product_code DESC NULLS LAST, policy_status DESC NULLS LAST, term_premium DESC NULLS LAST, currency DESC NULLS LAST, effective_date DESC NULLS LAST, expiration_date DESC NULLS LAST, holder_name DESC NULLS LAST, notes DESC NULLS LAST, createtime DESC NULLS LAST, updatetime DESC NULLS LAST) AS rn
  FROM pa_policy)
WHERE rn = 1
