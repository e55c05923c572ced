-- NULL counts of every policy column.
SELECT 'id' AS column_name, count(*) - count(id) AS null_rows, count(*) AS total_rows,
       (count(*) - count(id)) / count(*) AS null_share FROM pa_policy
UNION ALL
SELECT 'gwcbi___operation' AS column_name, count(*) - count(gwcbi___operation) AS null_rows, count(*) AS total_rows,
       (count(*) - count(gwcbi___operation)) / count(*) AS null_share FROM pa_policy
UNION ALL
SELECT 'gwcbi___seqval_hex' AS column_name, count(*) - count(gwcbi___seqval_hex) AS null_rows, count(*) AS total_rows,
       (count(*) - count(gwcbi___seqval_hex)) / count(*) AS null_share FROM pa_policy
UNION ALL
SELECT 'gwcbi___seqval' AS column_name, count(*) - count(gwcbi___seqval) AS null_rows, count(*) AS total_rows,
       (count(*) - count(gwcbi___seqval)) / count(*) AS null_share FROM pa_policy
UNION ALL
SELECT 'gwcbi___lsn' AS column_name, count(*) - count(gwcbi___lsn) AS null_rows, count(*) AS total_rows,
       (count(*) - count(gwcbi___lsn)) / count(*) AS null_share FROM pa_policy
UNION ALL
SELECT 'gwcbi___tx_id' AS column_name, count(*) - count(gwcbi___tx_id) AS null_rows, count(*) AS total_rows,
       (count(*) - count(gwcbi___tx_id)) / count(*) AS null_share FROM pa_policy
UNION ALL
SELECT 'gwcbi___payload_ts_ms' AS column_name, count(*) - count(gwcbi___payload_ts_ms) AS null_rows, count(*) AS total_rows,
       (count(*) - count(gwcbi___payload_ts_ms)) / count(*) AS null_share FROM pa_policy
UNION ALL
SELECT 'gwcbi___connector_ts_ms' AS column_name, count(*) - count(gwcbi___connector_ts_ms) AS null_rows, count(*) AS total_rows,
       (count(*) - count(gwcbi___connector_ts_ms)) / count(*) AS null_share FROM pa_policy
UNION ALL
SELECT 'policy_number' AS column_name, count(*) - count(policy_number) AS null_rows, count(*) AS total_rows,
       (count(*) - count(policy_number)) / count(*) AS null_share FROM pa_policy
UNION ALL
SELECT 'product_code' AS column_name, count(*) - count(product_code) AS null_rows, count(*) AS total_rows,
       (count(*) - count(product_code)) / count(*) AS null_share FROM pa_policy
UNION ALL
SELECT 'policy_status' AS column_name, count(*) - count(policy_status) AS null_rows, count(*) AS total_rows,
       (count(*) - count(policy_status)) / count(*) AS null_share FROM pa_policy
UNION ALL
SELECT 'term_premium' AS column_name, count(*) - count(term_premium) AS null_rows, count(*) AS total_rows,
       (count(*) - count(term_premium)) / count(*) AS null_share FROM pa_policy
UNION ALL
SELECT 'currency' AS column_name, count(*) - count(currency) AS null_rows, count(*) AS total_rows,
       (count(*) - count(currency)) / count(*) AS null_share FROM pa_policy
UNION ALL
SELECT 'effective_date' AS column_name, count(*) - count(effective_date) AS null_rows, count(*) AS total_rows,
       (count(*) - count(effective_date)) / count(*) AS null_share FROM pa_policy
UNION ALL
SELECT 'expiration_date' AS column_name, count(*) - count(expiration_date) AS null_rows, count(*) AS total_rows,
       (count(*) - count(expiration_date)) / count(*) AS null_share FROM pa_policy
UNION ALL
SELECT 'holder_name' AS column_name, count(*) - count(holder_name) AS null_rows, count(*) AS total_rows,
       (count(*) - count(holder_name)) / count(*) AS null_share FROM pa_policy
UNION ALL
SELECT 'notes' AS column_name, count(*) - count(notes) AS null_rows, count(*) AS total_rows,
       (count(*) - count(notes)) / count(*) AS null_share FROM pa_policy
UNION ALL
SELECT 'createtime' AS column_name, count(*) - count(createtime) AS null_rows, count(*) AS total_rows,
       (count(*) - count(createtime)) / count(*) AS null_share FROM pa_policy
UNION ALL
SELECT 'updatetime' AS column_name, count(*) - count(updatetime) AS null_rows, count(*) AS total_rows,
       (count(*) - count(updatetime)) / count(*) AS null_share FROM pa_policy
