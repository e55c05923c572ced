-- The book of every day from the changes known by then, and from all that had happened by then.
WITH changes AS (
  SELECT *, CAST(epoch_ms(gwcbi___payload_ts_ms) AS DATE) AS happened, CAST(epoch_ms(gwcbi___connector_ts_ms) AS DATE) AS arrived FROM pa_policy),
days AS (SELECT CAST(unnest(generate_series(min(happened), max(happened), INTERVAL 1 DAY)) AS DATE) AS day FROM changes),
states AS (
  SELECT k.kind, d.day, c.id, c.term_premium, c.gwcbi___operation,
         row_number() OVER (PARTITION BY k.kind, d.day, c.id ORDER BY lpad(gwcbi___seqval_hex, 32, '0') DESC NULLS FIRST,
           gwcbi___connector_ts_ms DESC, gwcbi___lsn DESC, gwcbi___tx_id DESC) AS rn
  FROM (VALUES ('reported'), ('corrected')) k(kind), days d JOIN changes c ON c.happened <= d.day
  WHERE c.id IS NOT NULL AND (k.kind = 'corrected' OR c.arrived <= d.day)),
alive AS (SELECT * FROM states WHERE rn = 1 AND gwcbi___operation IS DISTINCT FROM 1),
pairs AS (
  SELECT coalesce(r.day, c.day) AS day, r.id AS reported, c.id AS corrected, r.term_premium AS was, c.term_premium AS became
  FROM (SELECT * FROM alive WHERE kind = 'reported') r FULL JOIN (SELECT * FROM alive WHERE kind = 'corrected') c ON c.day = r.day AND c.id = r.id)
SELECT d.day, count(reported) AS reported_policies, count(corrected) AS corrected_policies,
       CAST(sum(was) AS DECIMAL(28, 2)) AS reported_premium, CAST(sum(became) AS DECIMAL(28, 2)) AS corrected_premium,
       count(*) FILTER (WHERE p.day IS NOT NULL AND (reported IS NULL OR corrected IS NULL OR was IS DISTINCT FROM became)) AS restated_policies
FROM days d LEFT JOIN pairs p ON p.day = d.day GROUP BY d.day
