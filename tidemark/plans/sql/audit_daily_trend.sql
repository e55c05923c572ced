-- Per table and audit day: runs, diff range, last diff and violations.
SELECT cda_raw_table_name, CAST(target_load_timestamp AS DATE) AS audit_day, count(*) AS audits,
       min(audit_diff) AS min_diff, max(audit_diff) AS max_diff,
       arg_max(audit_diff, target_load_timestamp) AS last_diff,
       count(*) FILTER (WHERE audit_diff <> 0 AND audit_diff_percent > 0) AS violations
FROM audit_history GROUP BY ALL
