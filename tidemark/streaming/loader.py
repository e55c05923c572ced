"""Incremental load of landed change files into a raw table, each file once.

The load is a Structured Streaming query over the table's landing folder:

* the file source's checkpoint remembers which files were loaded, so a rerun
  or a restart after a stop picks up only new files;
* each micro-batch is written with ``overwrite`` to its own ``_batch=<id>``
  folder, so a batch replayed after a crash between the write and the
  checkpoint commit replaces itself instead of duplicating rows;
* files are read under the table's stored schema: columns match by name
  ignoring case, missing ones read as NULL;
* the stream delivers file paths only; each micro-batch folds the schemas of its
  files into the stored schema (new columns are added at the end, compatible
  types widened) and reads them under the result; a type that cannot be read
  under the stored one fails the batch before anything of it is written;
* tables registered in Spark's catalog show each batch as soon as it is written.

Only names ending exactly in '.parquet' load.  Rows are never deduplicated:
redelivered copies stay, as the changelog received them.  Run it on demand
(``interval=None``: process what has landed, then stop) or on a schedule
(``interval="5 minutes"``: returns the running query).  :func:`rebuild_raw_table`
replaces a damaged table by all that has landed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from datetime import datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from tidemark.sources.raw_tables import (
    BATCH_COLUMN,
    SOURCE_FILE_COLUMN,
    SchemaConflict,
    TableState,
    fold_schema,
    loaded_files,
    loaded_path,
    read_state,
    registrations,
    show_registered,
    write_state,
)

DATA_GLOB = "*.parquet"
# A file source skips files older than maxFileAge relative to the newest file
# it has seen; back-dated files must still load, so the age is effectively
# unlimited.  The price is a seen-files log that keeps growing.
MAX_FILE_AGE = "36500d"
FILES_PER_BATCH = 10_000


@dataclass
class LoadResult:
    """What one load run did."""

    batches: list[int] = field(default_factory=list)
    rows_loaded: int = 0
    schema_changed: bool = False


def _footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shape of each Parquet file: its lower-cased column names with their types, in order of name."""
    import pyarrow.fs as fs
    import pyarrow.parquet as pq

    for rows in batches:
        shapes = []
        for path in rows["path"].to_pylist():
            local = path.startswith(("file:", "/"))
            store, inside = (fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")) if local else fs.FileSystem.from_uri(quote(path, safe=":/=@"))
            with store.open_input_file(inside) as file:
                shapes.append("\n".join(sorted(f"{f.name.lower()} {f.type}" for f in pq.read_schema(file))))
        yield pa.RecordBatch.from_arrays([rows["path"], pa.array(shapes, pa.string())], ["path", "shape"])


def landed_schemas(spark: SparkSession, paths: list[str]) -> list[T.StructType]:
    """Schemas that together cover all of the Parquet files.

    Spark merges the footers in parallel.  Where it cannot, because files differ in the width of a number, say,
    executors sort the files by shape and one file of each shape is read; Arrow must know their file system then.
    """
    try:
        return [spark.read.option("mergeSchema", "true").parquet(*paths).schema]
    except Exception as failure:
        if "CANNOT_MERGE_SCHEMAS" not in str(failure):
            raise
    files = spark.createDataFrame([(p,) for p in paths], "path string").repartition(max(1, len(paths) // 100))
    shapes = files.mapInArrow(_footers, "path string, shape string").groupBy("shape").agg(F.min("path").alias("path"))
    return [spark.read.parquet(r["path"]).schema for r in shapes.orderBy("path").collect()]


def _is_new(spark: SparkSession, checkpoint: str) -> bool:
    try:
        spark.read.text(f"{checkpoint.rstrip('/')}/metadata")
    except AnalysisException:
        return True
    return False


def landed_files(spark: SparkSession, landing: str, max_files_per_trigger: int) -> DataFrame:
    """The landing folder's data files as a stream of paths and lengths; contents stay unread."""
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", DATA_GLOB)
        .option("maxFileAge", MAX_FILE_AGE)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(landing)
        .select("path", "length")
    )


class _Load:
    """Writes micro-batches of landed files into ``state``, whose schema widens as they need."""

    def __init__(self, spark: SparkSession, state: TableState, table: str, result: LoadResult):
        self.spark, self.state, self.table, self.result = spark, state, table, result
        self.conflict: SchemaConflict | None = None

    def widened(self, schema: T.StructType) -> None:
        """Called before the first rows of a new schema are written."""
        self.state = replace(self.state, schema=schema)

    def written(self) -> None:
        """Called after each batch."""

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        paths = [r["path"] for r in batch.where("length > 0").select("path").collect()]
        if not paths:
            return
        schema = self.state.schema
        try:
            for landed in landed_schemas(self.spark, paths):
                schema = fold_schema(schema, landed, self.table)
        except SchemaConflict as conflict:
            self.conflict = conflict
            raise
        if schema != self.state.schema:
            self.widened(schema)
            self.result.schema_changed = True
        rows = self.spark.read.schema(schema).parquet(*paths).select("*", F.col("_metadata.file_path").alias(SOURCE_FILE_COLUMN))
        target = f"{self.state.data}/{BATCH_COLUMN}={batch_id}"
        rows.write.mode("overwrite").parquet(target)
        files = self.spark.read.parquet(target).select(SOURCE_FILE_COLUMN).distinct()
        files.write.mode("overwrite").parquet(f"{loaded_path(self.state.loads)}/{BATCH_COLUMN}={batch_id}")
        self.result.batches.append(batch_id)
        self.written()

    def run(self, landing: str, checkpoint: str, interval: str | None, max_files_per_trigger: int) -> StreamingQuery | None:
        """Load what has landed; with an ``interval``, return the query that goes on loading."""
        writer = landed_files(self.spark, landing, max_files_per_trigger).writeStream.foreachBatch(self).option("checkpointLocation", checkpoint)
        if self.table:
            writer = writer.queryName(f"load_{self.table.lower()}")
        if interval is not None:
            return writer.trigger(processingTime=interval).start()
        try:
            writer.trigger(availableNow=True).start().awaitTermination()
        except Exception:
            if self.conflict:
                raise self.conflict from None
            raise
        finally:
            if self.result.batches:
                rows = self.spark.read.schema(f"{BATCH_COLUMN} long").parquet(self.state.data)
                self.result.rows_loaded = rows.where(F.col(BATCH_COLUMN).isin(self.result.batches)).count()
        return None


class _TableLoad(_Load):
    """A load into the table in use: its state and its registrations follow at once."""

    def __init__(self, spark: SparkSession, path: str, table: str, result: LoadResult, as_of: datetime | str | None):
        super().__init__(spark, read_state(spark, path), table, result)
        self.path, self.as_of = path, as_of
        self.names = registrations(spark, path) if self.state else []

    def widened(self, schema: T.StructType) -> None:
        write_state(self.spark, self.path, schema, self.as_of)
        self.state = read_state(self.spark, self.path)

    def written(self) -> None:
        show_registered(self.spark, self.names, self.state)


def load_raw_table(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str | None = None,
    table: str = "",
    interval: str | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
    result: LoadResult | None = None,
    as_of: datetime | str | None = None,
) -> LoadResult | StreamingQuery:
    """Append each landed file of one table to its raw table exactly once.

    A micro-batch takes up to ``max_files_per_trigger`` files; the next one goes
    on with the rest.  ``result`` is filled even when the load fails midway.
    ``as_of`` (UTC, default now) is noted as the time of a new column or type.
    The checkpoint lies with the table unless one is given; a new one would restart
    batch ids and overwrite earlier batches, so a table with batches refuses it.
    """
    result = LoadResult() if result is None else result
    load = _TableLoad(spark, table_path, table, result, as_of)
    if load.state is None:
        raise FileNotFoundError(f"table {table or table_path}: no raw table at {table_path}")
    checkpoint = checkpoint or load.state.checkpoint
    if _is_new(spark, checkpoint) and not loaded_files(spark, table_path).isEmpty():
        raise ValueError(f"table {table or table_path}: it has batches, but {checkpoint} holds no checkpoint")
    return load.run(landing, checkpoint, interval, max_files_per_trigger) or result


def rebuild_raw_table(
    spark: SparkSession,
    landing: str,
    table_path: str,
    table: str = "",
    max_files_per_trigger: int = FILES_PER_BATCH,
    as_of: datetime | str | None = None,
) -> LoadResult:
    """Replace all rows of a raw table by those of every file in its landing folder.

    Rows, schema and the record of loaded files are built anew beside the old ones; whatever the damage was has
    no part in them.  One new state then switches to them, and later loads (without a checkpoint of their own) go on from
    there.  If the rebuild fails, or no file has landed, the table stays as it is.  Stop scheduled loads of the table first.
    """
    if read_state(spark, table_path) is None:
        raise FileNotFoundError(f"table {table or table_path}: no raw table at {table_path}")
    name = f"_rebuilt-{uuid.uuid4().hex}"
    data = f"{table_path.rstrip('/')}/{name}"
    load = _Load(spark, TableState(0, None, T.StructType([]), data, data), table, LoadResult())
    load.run(landing, load.state.checkpoint, None, max_files_per_trigger)
    if not load.result.batches:
        raise FileNotFoundError(f"table {table or table_path}: no data file has landed in {landing}")
    write_state(spark, table_path, load.state.schema, as_of, name)
    show_registered(spark, registrations(spark, table_path), read_state(spark, table_path))
    return load.result


__all__ = ["LoadResult", "SchemaConflict", "landed_files", "load_raw_table", "rebuild_raw_table"]
