-- Landed files per table folder, path relative to the folder.
SELECT split_part(relative_path, '/', 1) AS table_name,
       substr(relative_path, strpos(relative_path, '/') + 1) AS relative_path, size, last_modified
FROM landed_files WHERE contains(relative_path, '/')
