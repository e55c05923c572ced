-- Files in table folders that a load skips or fails on, with the first reason.
WITH f AS (
  SELECT relative_path, split_part(relative_path, '/', 1) AS table_name,
         regexp_extract(relative_path, '[^/]*$') AS name, size
  FROM landed_files WHERE contains(relative_path, '/')),
r AS (
  SELECT relative_path, table_name,
         CASE WHEN starts_with(name, '.') OR starts_with(name, '_') THEN 'HIDDEN'
              WHEN NOT suffix(name, '.parquet') THEN 'NOT_PARQUET'
              WHEN size = 0 THEN 'EMPTY' END AS reason
  FROM f)
SELECT * FROM r WHERE reason IS NOT NULL
