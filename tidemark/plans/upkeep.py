"""Upkeep of raw tables: merging small files and purging entities deleted long ago.

Both jobs write new files beside the old ones and then switch to them by one new state of the table, so readers that have
started finish on the old files, and a stop midway leaves the old contents in force.  They remove no file from
storage: delete files out of use there, by age.  The record of loaded files stays, so later loads add new files only.
Don't run them while a load of the same table runs.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidemark.functions import OPERATION, SEQUENCE_HEX, delete_flag, sequence_key
from tidemark.operators.merge import KEY, TIE_BREAKERS
from tidemark.sources.raw_tables import (
    BATCH_COLUMN,
    SOURCE_FILE_COLUMN,
    Replaced,
    TableState,
    add_state,
    files_in_use,
    read_raw_table,
    read_state,
    registrations,
    show_registered,
    utc_text,
)

TARGET_BYTES = 128 << 20
RETENTION_DAYS = 14
CHANGED_AT_MS = "gwcbi___payload_ts_ms"
DAY_MS = 86_400_000


def _state(spark: SparkSession, path: str) -> TableState:
    state = read_state(spark, path)
    if state is None:
        raise FileNotFoundError(f"no raw table at {path}")
    return state


def _switch(spark: SparkSession, path: str, state: TableState) -> TableState:
    """Put ``state`` in force, for readers by path and by name."""
    add_state(spark, path, state)
    state = _state(spark, path)
    show_registered(spark, registrations(spark, path), state)
    return state


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """The table's files in use: ``path``, ``length`` in bytes and ``batch``.  Lists them without reading any."""
    state = _state(spark, path)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    batch = F.regexp_extract("path", f"/{BATCH_COLUMN}=(-?[0-9]+)/", 1).cast("long").alias("batch")
    return reader.load(state.data).where(files_in_use(state, "path", "length")).select("path", "length", batch)


def _last_settled_batch(spark: SparkSession, path: str, state: TableState) -> int:
    """The last batch that no load will write again.

    A load that was stopped repeats a batch it had not noted as done.  Where the loads keep their checkpoint elsewhere,
    that may be the newest batch.
    """
    try:
        done = spark.read.text(f"{state.checkpoint}/commits").agg(F.max(F.col("_metadata.file_name").cast("long"))).first()[0]
    except AnalysisException:
        newest = data_files(spark, path).agg(F.max("batch")).first()[0]
        done = None if newest is None else newest - 1
    return -1 if done is None else done


def compact_raw_table(spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES) -> int:
    """Merge small files of a raw table into files of about ``target_bytes``; returns how many files were replaced.

    Afterwards at most one file is smaller than half of the target and none larger than twice the target, batches aside that
    a stopped load will write again.  Files of the right size are left alone, so a second run replaces nothing.
    Rows stay in the order of their batches and source files, which keeps the files' value ranges narrow.
    A first pass cannot know how much smaller merged rows compress; further ones merge what came out too small.
    """
    state, replaced, before = _state(spark, path), 0, None
    last, low, high = _last_settled_batch(spark, path, state), target_bytes // 2, 2 * target_bytes
    while True:
        wrong = data_files(spark, path).where((F.col("batch") <= last) & ((F.col("length") < low) | (F.col("length") > high)))
        files, size, large = wrong.agg(F.count("path"), F.sum("length"), F.count_if(F.col("length") > high)).first()
        if (files < 2 and not large) or files == before:
            return replaced
        if state.merged is None:  # from now on readers leave out merged files that no state names
            state = _switch(spark, path, replace(state, merged=()))
        merged = min([-time.time_ns() // 1000, *(m - 1 for m in state.merged)])  # below all earlier ones
        rule = Replaced(merged, last, low, high)
        rows = read_raw_table(spark, path, with_load_columns=True).where(
            f"{BATCH_COLUMN} <= {last} AND (_metadata.file_size < {low} OR _metadata.file_size > {high})"
        )
        order = [BATCH_COLUMN, SOURCE_FILE_COLUMN, F.xxhash64(*[f.name for f in state.schema.fields])]
        rows = rows.repartitionByRange(max(1, round(size / target_bytes)), *order)
        rows.drop(BATCH_COLUMN).write.parquet(f"{state.data}/{BATCH_COLUMN}={merged}")
        others = tuple(r for r in state.replaced if (r.below, r.above) != (low, high))
        state = _switch(spark, path, replace(state, merged=(*state.merged, merged), replaced=(*others, rule)))
        replaced, before = replaced + files, files


def _rank() -> Column:
    """The sequence as text that sorts like it; a missing sequence counts as the newest."""
    return F.coalesce(sequence_key(SEQUENCE_HEX), F.lit("~"))


def purged_keys(spark: SparkSession, path: str) -> DataFrame:
    """The purged entities: ``id`` and ``last_sequence``, up to which their changes are purged."""
    state = _state(spark, path)
    if state.purged is None:
        return read_raw_table(spark, path).where("false").select(KEY, F.lit("").alias("last_sequence"))
    return spark.read.parquet(state.purged)


def purge_deleted(spark: SparkSession, path: str, as_of: datetime | str | None = None, retention_days: int = RETENTION_DAYS) -> int:
    """Erase entities that were deleted more than ``retention_days`` days before ``as_of`` (UTC, default now) from a raw table.

    An entity goes with all its changes if its newest one is a delete that old; one revived later stays, and so do
    rows without an id.  Only the ids and last sequences of purged entities are kept (:func:`purged_keys`): old changes
    that land again, also by a rebuild, go with the next purge, while a newer change starts the entity anew.
    Returns the number of rows removed.  The table's state adds them up in ``purged_rows``, for audits that compare counts.
    """
    state = _state(spark, path)
    now = datetime.fromisoformat(utc_text(as_of)).replace(tzinfo=timezone.utc)
    limit = int(now.timestamp() * 1000) - retention_days * DAY_MS
    rows, known = read_raw_table(spark, path, with_load_columns=True), purged_keys(spark, path)
    up_to_purge = lambda keys: (rows[KEY] == keys[KEY]) & (_rank() <= keys["last_sequence"])
    # The greatest struct is the newest change; found in each task before the shuffle, however many changes an entity has.
    # If that one is purged already, so are all others, and its entity keeps its last sequence.
    newest = F.max(F.struct(_rank().alias("last_sequence"), *[c for c in TIE_BREAKERS if c in rows.columns], OPERATION, CHANGED_AT_MS)).alias("newest")
    latest = rows.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(newest).select(KEY, "newest.*")
    expired = latest.where((delete_flag(OPERATION) == "Y") & (F.col(CHANGED_AT_MS) < limit)).select(KEY, "last_sequence")
    mark = uuid.uuid4().hex
    purged = f"{path.rstrip('/')}/_purged-{mark}"
    known.unionByName(expired).groupBy(KEY).agg(F.max("last_sequence").alias("last_sequence")).write.parquet(purged)
    keys = spark.read.parquet(purged)
    removed = rows.join(keys, up_to_purge(keys), "left_semi").count()
    if not removed:
        return 0
    # A batch that a stopped load will write again keeps its number, so that it replaces itself.
    last = _last_settled_batch(spark, path, state)
    kept = rows.join(keys, up_to_purge(keys), "left_anti")
    kept = kept.withColumn(BATCH_COLUMN, F.when(F.col(BATCH_COLUMN) > last, F.col(BATCH_COLUMN)).otherwise(-1))
    data = f"{path.rstrip('/')}/_kept-{mark}"
    kept.write.partitionBy(BATCH_COLUMN).parquet(data)
    _switch(spark, path, replace(state, data=data, merged=None, replaced=(), purged=purged, purged_rows=state.purged_rows + removed))
    return removed
