-- Columns of the readable data files, by table and lower-cased name.
WITH files AS (
  SELECT lower(split_part(f.relative_path, '/', 1)) AS table_name, f.relative_path, f.last_modified, s.columns
  FROM landed_files f JOIN landed_schemas s USING (relative_path)
  WHERE f.relative_path LIKE '%/%' AND f.relative_path LIKE '%.parquet'),
held AS (SELECT table_name, relative_path, last_modified, unnest(columns) AS c FROM files),
counted AS (SELECT table_name, count(*) AS table_files FROM files GROUP BY 1),
columns AS (
  SELECT table_name, lower(c.name) AS column_name, list_sort(list_distinct(list(c.type))) AS types,
         count(DISTINCT relative_path) AS column_files, min(last_modified) AS first_seen, max(last_modified) AS last_seen
  FROM held WHERE c.name IS NOT NULL AND c.type IS NOT NULL GROUP BY 1, 2)
SELECT table_name, column_name, types, table_files, column_files, first_seen, last_seen,
       len(types) > 1 AND types <> ['bigint', 'int'] AS conflict
FROM columns JOIN counted USING (table_name)
