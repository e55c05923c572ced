-- Each data file's first successful load at or after it landed.
WITH files AS (
  SELECT relative_path, split_part(relative_path, '/', 1) AS table_name, last_modified FROM landed_files
  WHERE relative_path LIKE '%/%' AND relative_path LIKE '%.parquet'),
waited AS (
  SELECT f.*, (SELECT min(query_start_time) FROM task_runs t
               WHERE t.name = upper(f.table_name) || '_COPY_TASK' AND t.state = 'SUCCEEDED' AND t.query_start_time >= f.last_modified) AS loaded
  FROM files f)
SELECT table_name, CAST(timezone('UTC', last_modified) AS DATE) AS landing_day, count(*) AS files, count(*) - count(loaded) AS waiting_files,
       avg((epoch_us(loaded) - epoch_us(last_modified)) / 60000000.0) AS avg_delay_min,
       max((epoch_us(loaded) - epoch_us(last_modified)) / 60000000.0) AS max_delay_min
FROM waited GROUP BY ALL
