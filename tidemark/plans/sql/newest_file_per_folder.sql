-- Newest '.snappy.parquet' file per table and first-level folder.
WITH f AS (
  SELECT split_part(relative_path, '/', 1) AS table_name, split_part(relative_path, '/', 2) AS folder,
         relative_path, last_modified
  FROM landed_files
  WHERE length(relative_path) - length(replace(relative_path, '/', '')) >= 2
    AND suffix(relative_path, '.snappy.parquet'))
SELECT table_name, folder, relative_path, last_modified FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, folder ORDER BY last_modified DESC, relative_path) AS rn FROM f)
WHERE rn = 1
