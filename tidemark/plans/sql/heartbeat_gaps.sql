-- Consecutive distinct beat times more than 20 minutes apart.
WITH beats AS (SELECT DISTINCT createtime FROM heartbeat WHERE createtime IS NOT NULL),
pairs AS (SELECT createtime AS gap_start, lead(createtime) OVER (ORDER BY createtime) AS gap_end FROM beats)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 AS gap_minutes
FROM pairs WHERE gap_end IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 > 20
