-- Live policies known on 16 March against those known on 1 April, column by column.
WITH known AS (
  SELECT m.moment, p.*, row_number() OVER (PARTITION BY m.moment, id ORDER BY lpad(gwcbi___seqval_hex, 32, '0') DESC NULLS FIRST,
           gwcbi___connector_ts_ms DESC, gwcbi___lsn DESC, gwcbi___tx_id DESC) AS rn
  FROM (VALUES (1742083200000), (1743465600000)) m(moment) JOIN pa_policy p ON p.gwcbi___connector_ts_ms <= m.moment
  WHERE id IS NOT NULL),
alive AS (SELECT * FROM known WHERE rn = 1 AND gwcbi___operation IS DISTINCT FROM 1),
o AS (SELECT * FROM alive WHERE moment = 1742083200000), n AS (SELECT * FROM alive WHERE moment = 1743465600000),
compared AS (
  SELECT coalesce(o.id, n.id) AS id, CASE WHEN o.id IS NULL THEN 'INSERT' WHEN n.id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS change,
         list_filter([CASE WHEN o.createtime IS DISTINCT FROM n.createtime THEN 'createtime' END,
                      CASE WHEN o.currency IS DISTINCT FROM n.currency THEN 'currency' END,
                      CASE WHEN o.effective_date IS DISTINCT FROM n.effective_date THEN 'effective_date' END,
                      CASE WHEN o.expiration_date IS DISTINCT FROM n.expiration_date THEN 'expiration_date' END,
                      CASE WHEN o.holder_name IS DISTINCT FROM n.holder_name THEN 'holder_name' END,
                      CASE WHEN o.notes IS DISTINCT FROM n.notes THEN 'notes' END,
                      CASE WHEN o.policy_number IS DISTINCT FROM n.policy_number THEN 'policy_number' END,
                      CASE WHEN o.policy_status IS DISTINCT FROM n.policy_status THEN 'policy_status' END,
                      CASE WHEN o.product_code IS DISTINCT FROM n.product_code THEN 'product_code' END,
                      CASE WHEN o.term_premium IS DISTINCT FROM n.term_premium THEN 'term_premium' END,
                      CASE WHEN o.updatetime IS DISTINCT FROM n.updatetime THEN 'updatetime' END], lambda x: x IS NOT NULL) AS names,
         n.policy_number, n.product_code, n.policy_status, n.term_premium, n.currency, n.effective_date, n.expiration_date,
         n.holder_name, n.notes, n.createtime, n.updatetime
  FROM o FULL JOIN n ON o.id = n.id)
SELECT id, change, CASE WHEN change = 'UPDATE' THEN names END AS changed_columns, * EXCLUDE (id, change, names)
FROM compared WHERE change <> 'UPDATE' OR len(names) > 0
