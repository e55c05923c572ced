-- Every policy's state at the end of every day, counted by product and currency.
WITH changes AS (SELECT *, CAST(epoch_ms(gwcbi___payload_ts_ms) AS DATE) AS happened FROM pa_policy),
days AS (SELECT CAST(unnest(generate_series(min(happened), max(happened), INTERVAL 1 DAY)) AS DATE) AS day FROM changes),
states AS (
  SELECT d.day, c.*, row_number() OVER (PARTITION BY d.day, c.id ORDER BY lpad(gwcbi___seqval_hex, 32, '0') DESC NULLS FIRST,
           gwcbi___connector_ts_ms DESC, gwcbi___lsn DESC, gwcbi___tx_id DESC) AS rn
  FROM days d JOIN changes c ON c.happened <= d.day WHERE c.id IS NOT NULL)
SELECT day, upper(trim(product_code, ' ')) AS product, currency, count(*) AS policies, CAST(sum(term_premium) AS DECIMAL(28, 2)) AS premium
FROM states WHERE rn = 1 AND gwcbi___operation IS DISTINCT FROM 1 GROUP BY ALL
