"""The producer's manifest: one JSON object per document, table key -> entry.

Each entry holds ``totalProcessedRecordsCount``, ``lastSuccessfulWriteTimestamp``
(epoch milliseconds) and ``schemaHistory`` (schema folder id -> epoch ms).  The
producer writes numbers either as JSON numbers or as quoted digit strings, so
both are accepted; anything else reads as NULL.

Parsing uses Spark's variant type: ``try_parse_json`` skips bodies that are not
JSON, and ``variant_explode`` yields one row per top-level key of an object
(array elements have no key and are dropped).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import epoch_ms_to_utc, utc_wall_clock

COUNT_FIELD = "totalProcessedRecordsCount"
WRITE_TIME_FIELD = "lastSuccessfulWriteTimestamp"
SCHEMA_HISTORY_FIELD = "schemaHistory"


def _int_or_null(text_col: str, number_col: str) -> F.Column:
    """A whole JSON number in any notation, such as 1.2E7, or a string of digits; else NULL."""
    digits = F.when(F.col(text_col).rlike(r"^-?[0-9]+$"), F.expr(f"try_cast({text_col} AS BIGINT)"))
    whole = F.when(F.col(number_col) == F.floor(number_col), F.expr(f"try_cast({number_col} AS BIGINT)"))
    return F.coalesce(digits, whole)


def _json_number(field: str) -> str:
    """SQL for a field that is a JSON number, not a string, as a decimal."""
    path = f"e.value, '$.{field}'"
    return (
        f"CASE WHEN schema_of_variant(try_variant_get({path}, 'variant')) <> 'STRING' "
        f"THEN try_cast(try_variant_get({path}, 'string') AS DECIMAL(38, 6)) END"
    )


def manifest_entries(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Flatten manifest documents into one row per document and top-level key.

    ``documents`` needs ``manifest_id``, ``written_at`` and ``body`` (JSON text).
    Output: ``manifest_id, written_at, table_name`` (the key exactly as written),
    ``src_row_count`` (long), ``parquet_write_timestamp`` (UTC ``timestamp_ntz``)
    and ``schema_history`` (``map<string,string>``; an empty object gives an
    empty map).
    """
    exploded = spark.sql(
        f"""
        SELECT d.manifest_id, d.written_at, e.key AS table_name,
               try_variant_get(e.value, '$.{COUNT_FIELD}', 'string') AS count_text,
               try_variant_get(e.value, '$.{WRITE_TIME_FIELD}', 'string') AS time_text,
               {_json_number(COUNT_FIELD)} AS count_number,
               {_json_number(WRITE_TIME_FIELD)} AS time_number,
               try_variant_get(e.value, '$.{SCHEMA_HISTORY_FIELD}', 'map<string,string>')
                   AS schema_history
        FROM {{documents}} d, LATERAL variant_explode(try_parse_json(d.body)) e
        WHERE e.key IS NOT NULL
        """,
        documents=documents.select("manifest_id", "written_at", "body"),
    )
    return exploded.select(
        "manifest_id",
        "written_at",
        "table_name",
        _int_or_null("count_text", "count_number").alias("src_row_count"),
        epoch_ms_to_utc(_int_or_null("time_text", "time_number")).alias("parquet_write_timestamp"),
        "schema_history",
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """The manifest file of a landing area as a document, written when the file was last changed."""
    written_at = utc_wall_clock("_metadata.file_modification_time").alias("written_at")
    return spark.read.text(path, wholetext=True).select(F.lit(1).cast("long").alias("manifest_id"), written_at, F.col("value").alias("body"))


def newest_document(documents: DataFrame) -> DataFrame:
    """The manifest document(s) with the greatest ``written_at``.

    Joins on a one-row aggregate, so nothing is collected to the driver and the
    small side is broadcast with a known size of one row.
    """
    newest = documents.agg(F.max("written_at").alias("written_at"))
    return documents.join(F.broadcast(newest), "written_at").select(documents.columns)


def newest_entries(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``manifest_entries`` of the newest document only."""
    return manifest_entries(spark, newest_document(documents))
