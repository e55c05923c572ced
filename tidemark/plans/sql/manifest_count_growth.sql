-- Each key's claimed count against the previous document holding the key.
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
  FROM entry_fields)
SELECT manifest_id, written_at, table_name, src_row_count,
       lag(src_row_count) OVER (PARTITION BY table_name ORDER BY written_at, manifest_id) AS previous_count,
       src_row_count - lag(src_row_count) OVER (PARTITION BY table_name ORDER BY written_at, manifest_id) AS count_delta
FROM entries
