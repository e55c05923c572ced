-- Every raw policy change with its soft-delete flag.
SELECT id, gwcbi___seqval_hex, gwcbi___operation,
       CASE WHEN gwcbi___operation = 1 THEN 'Y' ELSE 'N' END AS etl_del_fl
FROM pa_policy
