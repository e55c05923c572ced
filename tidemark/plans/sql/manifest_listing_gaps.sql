-- Newest-manifest tables against table folders holding '.snappy.parquet' files.
WITH entry_keys AS (
  SELECT manifest_id, written_at, body, unnest(json_keys(body)) AS table_name
  FROM feed_manifest WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
entry_fields AS (
  SELECT manifest_id, written_at, table_name,
         json_extract_string(body, '$."' || table_name || '".totalProcessedRecordsCount') AS c,
         json_extract_string(body, '$."' || table_name || '".lastSuccessfulWriteTimestamp') AS t,
         json_extract(body, '$."' || table_name || '".schemaHistory') AS h
  FROM entry_keys),
entries AS (
  SELECT manifest_id, written_at, table_name,
         CASE WHEN regexp_full_match(c, '-?[0-9]+') THEN TRY_CAST(c AS BIGINT) END AS src_row_count,
         CASE WHEN regexp_full_match(t, '-?[0-9]+') THEN epoch_ms(TRY_CAST(t AS BIGINT)) END AS parquet_write_timestamp,
         CASE WHEN json_type(h) = 'OBJECT' THEN map_from_entries(list_transform(json_keys(h),
              lambda x: struct_pack(k := x, v := json_extract_string(h, '$."' || x || '"')))) END AS schema_history
  FROM entry_fields),
newest AS (
  SELECT * FROM entries WHERE written_at = (SELECT max(written_at) FROM feed_manifest)),
m AS (SELECT DISTINCT lower(split_part(table_name, '/', 1)) AS table_name FROM newest),
f AS (SELECT lower(split_part(relative_path, '/', 1)) AS table_name, count(*) AS data_files
      FROM landed_files WHERE contains(relative_path, '/') AND suffix(relative_path, '.snappy.parquet')
      GROUP BY 1)
SELECT coalesce(m.table_name, f.table_name) AS table_name, m.table_name IS NOT NULL AS in_manifest,
       coalesce(f.data_files, 0) AS data_files
FROM m FULL OUTER JOIN f ON m.table_name = f.table_name
