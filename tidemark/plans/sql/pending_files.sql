-- Data files landed after the newest successful load of their table.
WITH last_load AS (
  SELECT name, max(query_start_time) AS last_load_start FROM task_runs WHERE state = 'SUCCEEDED' GROUP BY name),
files AS (
  SELECT relative_path, split_part(relative_path, '/', 1) AS table_name, last_modified
  FROM landed_files WHERE contains(relative_path, '/') AND suffix(relative_path, '.parquet'))
SELECT f.relative_path, f.table_name, f.last_modified, l.last_load_start
FROM files f LEFT JOIN last_load l ON l.name = upper(f.table_name) || '_COPY_TASK'
WHERE l.last_load_start IS NULL OR f.last_modified > l.last_load_start
