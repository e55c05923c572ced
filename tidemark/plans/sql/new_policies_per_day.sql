-- Policies first seen per UTC day of their earliest change time.
WITH firsts AS (
  SELECT id, min(gwcbi___payload_ts_ms) AS first_ms,
         arg_min(length(gwcbi___seqval_hex), gwcbi___payload_ts_ms) AS first_seq_len
  FROM pa_policy WHERE id IS NOT NULL GROUP BY id)
SELECT CAST(epoch_ms(first_ms) AS DATE) AS day, count(*) AS new_ids,
       count(*) FILTER (WHERE first_seq_len <= 8) AS initial_load_ids
FROM firsts GROUP BY 1
