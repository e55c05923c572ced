-- Raw claim changes without the six bookkeeping columns.
SELECT id, gwcbi___operation, claim_number, policy_id, loss_date, loss_cause, claim_state, reserve_amount,
       adjuster_note, createtime, updatetime
FROM cl_claim
