"""Ingestion jobs: infer a new table's schema, onboard new tables, load raw tables.

* :func:`infer_table_schema` reads only the footer of one landed file: the
  newest '.snappy.parquet' file among the newest file of each first-level
  (schema) folder of the table.
* :func:`onboard_new_tables` creates, empty, every table the newest manifest
  lists that the raw layer lacks, each from its inferred schema.
* :func:`load_all_raw_tables` logs a run start, loads every raw table's new
  files with the streaming loader (each file once), keeps going past a failed
  table and appends one attempt row per table to the run history.

Table lists are per table, never per row, so the few values the driver
handles (table names, one schema per table) do not grow with the data.
"""

from __future__ import annotations

import traceback
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import discovery
from tidemark.operators.runs import LOAD_ALL_STEP, RETRY_CODES, task_name
from tidemark.plans.raw_layer import RawLayer
from tidemark.plans.runlog import append_run_log
from tidemark.sources import listing as listing_src
from tidemark.sources import manifest as manifest_src
from tidemark.sources.raw_tables import SchemaConflict
from tidemark.streaming.loader import LoadResult, load_raw_table

# Error codes written to the run history.  Only RETRYABLE_ERROR is retried by
# the monitor; the others need a person (a schema change, a missing table).
RETRYABLE_ERROR = RETRY_CODES[0]
SCHEMA_CONFLICT_ERROR = "100071"
MISSING_TABLE_ERROR = "100072"

HISTORY_SCHEMA = (
    "query_id string, name string, database_name string, schema_name string, state string, "
    "error_code string, error_message string, scheduled_time timestamp, query_start_time timestamp, "
    "completed_time timestamp, attempt_number int, rows_loaded bigint"
)


class MissingDataFile(LookupError):
    """A table has no landed data file to infer its schema from."""


def _now() -> datetime:
    return datetime.now(timezone.utc)


def newest_data_file_of(listing: DataFrame, table: str) -> str:
    """Relative path of the table's schema file; folder names match ignoring case."""
    newest = listing_src.newest_data_file(
        listing.where(F.lower(F.split_part("relative_path", F.lit("/"), F.lit(1))) == table.lower())
    )
    row = newest.select("relative_path").first()
    if row is None:
        raise MissingDataFile(f"table {table.upper()}: no '{listing_src.INFERENCE_SUFFIX}' data file landed")
    return row["relative_path"]


def _join(root: str, relative: str) -> str:
    return f"{root.rstrip('/')}/{relative.lstrip('/')}"


def landed_schema(spark: SparkSession, listing: DataFrame, landing_root: str, table: str) -> T.StructType:
    """The schema of the table's newest landed data file (footer only)."""
    return spark.read.parquet(_join(landing_root, newest_data_file_of(listing, table))).schema


def infer_table_schema(spark: SparkSession, listing: DataFrame, landing_root: str, table: str) -> DataFrame:
    """Columns of a new table: lower-cased name, Spark type name, 1-based ordinal."""
    schema = landed_schema(spark, listing, landing_root, table)
    rows = [(f.name.lower(), f.dataType.simpleString(), i + 1) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "column_name string, data_type string, ordinal int")


def onboard_new_tables(
    spark: SparkSession,
    manifest_documents: DataFrame,
    catalog: DataFrame,
    listing: DataFrame,
    landing_root: str,
    layer: RawLayer,
    prefix: str = discovery.ALL,
    raw_schema: str = "FEED_PA_RAW",
    as_of: datetime | str | None = None,
) -> DataFrame:
    """Create empty every newest-manifest table that has no raw table yet.

    A table counts as existing when the catalog lists it as a base table of
    ``raw_schema`` or the raw layer holds it already, so a rerun creates
    nothing.  All schemas are inferred before anything is created: a table
    without a data file fails the job, naming it, with nothing created.
    Returns the created names (lower case), ascending.
    """
    keys = discovery.manifest_table_keys(manifest_src.newest_entries(spark, manifest_documents))
    candidates = discovery.new_manifest_tables(keys, catalog, raw_schema, prefix)
    names = sorted(r["table_name"] for r in candidates.collect())
    names = [n for n in names if not layer.exists(n)]
    schemas = {n: landed_schema(spark, listing, landing_root, n) for n in names}
    for name in names:
        layer.create(name, schemas[name], as_of)
    return spark.createDataFrame([(n,) for n in names], "table_name string")


def _error_code(exc: BaseException) -> str:
    if isinstance(exc, SchemaConflict):
        return SCHEMA_CONFLICT_ERROR
    if isinstance(exc, FileNotFoundError):
        return MISSING_TABLE_ERROR
    return RETRYABLE_ERROR


def landing_folders(layer: RawLayer, landing_root: str) -> dict[str, str]:
    """Where the files of every table of the layer land: the folders of its name, in upper or lower case."""
    either = lambda c: f"[{c.lower()}{c.upper()}]" if c.isalpha() else c
    return {t: f"{landing_root.rstrip('/')}/{''.join(map(either, t))}" for t in layer.tables()}


def load_all_raw_tables(
    spark: SparkSession,
    layer: RawLayer,
    landings: Mapping[str, str] | str,
    run_log_path: str,
    history_path: str,
    env: str = "PROD",
    tasks: Sequence[str] | None = None,
    as_of: datetime | str | None = None,
    database: str = "FEEDDB",
    raw_schema: str = "FEED_PA_RAW",
    parallelism: int = 4,
) -> DataFrame:
    """Load every raw table (or only the listed tasks) once, past failures.

    ``landings`` is the landing area, in which every table the layer holds has a folder of
    its name, or maps table names to their landing folders.  The run
    first appends ``{"SP_NAME": "LOAD_ALL_RAW", "ENV": env}`` to the run log.
    Each attempt appends one row to the run history at ``history_path``
    (the task-history columns plus ``rows_loaded``).  Returns one row per
    attempted table: ``name, state, error_code, rows_loaded``.
    """
    append_run_log(spark, run_log_path, LOAD_ALL_STEP, env, as_of)
    if isinstance(landings, str):
        landings = landing_folders(layer, landings)
    wanted = {t.upper() for t in tasks} if tasks is not None else None
    tables = [t for t in sorted(landings, key=str.lower) if wanted is None or task_name(t) in wanted]

    def attempt(table: str) -> tuple:
        scheduled = _now()
        state, code, message, result = "SUCCEEDED", None, None, LoadResult()
        started = _now()
        try:
            load_raw_table(spark, landings[table], layer.path(table), table=table, result=result, as_of=as_of)
        except Exception as exc:  # one table's failure must not stop the run
            state, code = "FAILED", _error_code(exc)
            message = "".join(traceback.format_exception_only(type(exc), exc)).strip()
        return (str(uuid.uuid4()), task_name(table), database, raw_schema, state, code, message,
                scheduled, started, _now(), 1, result.rows_loaded)

    # Tables load concurrently: each is its own streaming query and Spark
    # schedules their jobs side by side on the cluster.
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tables) or 1))) as pool:
        attempts = list(pool.map(attempt, tables))
    history = spark.createDataFrame(attempts, HISTORY_SCHEMA)
    history.coalesce(1).write.mode("append").parquet(history_path)
    ids = [a[0] for a in attempts]
    return (
        spark.read.parquet(history_path)
        .where(F.col("query_id").isin(ids))
        .select("name", "state", "error_code", "rows_loaded")
    )


def reloader(
    spark: SparkSession,
    layer: RawLayer,
    landings: Mapping[str, str] | str,
    run_log_path: str,
    history_path: str,
    env: str = "PROD",
):
    """A callback for the monitor: reload the given task names with
    :func:`load_all_raw_tables` and return its attempt rows."""

    def reload(tasks: list[str]) -> DataFrame:
        return load_all_raw_tables(spark, layer, landings, run_log_path, history_path, env, tasks=tasks)

    return reload
