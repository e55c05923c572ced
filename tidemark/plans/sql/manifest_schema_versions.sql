-- Schema-history entries of each key in the newest manifest, numbered by start time.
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
hist AS (
  SELECT table_name, unnest(map_keys(schema_history)) AS schema_id, unnest(map_values(schema_history)) AS since_text
  FROM newest WHERE schema_history IS NOT NULL),
timed AS (
  SELECT table_name, schema_id,
         CASE WHEN regexp_full_match(since_text, '-?[0-9]+') THEN epoch_ms(TRY_CAST(since_text AS BIGINT)) END AS schema_since
  FROM hist)
SELECT table_name, schema_id, schema_since,
       CAST(row_number() OVER (PARTITION BY table_name ORDER BY schema_since NULLS LAST, schema_id) AS INTEGER) AS version_number
FROM timed
