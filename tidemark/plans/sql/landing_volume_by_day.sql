-- Files and bytes landed per table folder and UTC day.
SELECT split_part(relative_path, '/', 1) AS table_name, CAST(timezone('UTC', last_modified) AS DATE) AS day,
       count(*) AS files, count(*) FILTER (WHERE relative_path LIKE '%.parquet') AS data_files, sum(size)::BIGINT AS bytes
FROM landed_files WHERE contains(relative_path, '/') GROUP BY ALL
