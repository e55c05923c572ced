"""Per-entity change history: versions, transitions, arrival disorder.

Versions are the distinct changes of an entity with a key and a sequence,
ordered by the zero-padded hex sequence.  These operators need the whole
ordered history of each key, so they run as windows partitioned by the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import OPERATION, SEQUENCE_HEX, delete_flag, epoch_ms_to_utc, sequence_key
from tidemark.operators.merge import DELETE_FLAG, KEY, TIE_BREAKERS, change_order
from tidemark.operators.topn import keep_first



def distinct_versions(changes: DataFrame) -> DataFrame:
    """Changes with a key and a sequence, identical copies kept once."""
    return changes.where(F.col(KEY).isNotNull() & F.col(SEQUENCE_HEX).isNotNull()).dropDuplicates()


def _default_slices(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def linked_versions(
    changes: DataFrame, carry: tuple[str, ...], slices: int | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Distinct versions of every key, oldest first, each with its neighbours.

    Adds ``version_number`` (from 1), ``__prev_<c>`` and ``__next_<c>`` for each
    column ``c`` of ``carry`` (NULL at the ends) and ``is_current`` (no later
    version).  The order is the exact reverse of the current-state ranking, so
    a key's last version is its current-state row; versions that tie come in the order of a hash.
    Of the other columns only the operation and those of ``keep`` remain.

    A key may hold a large share of all rows.  The versions are therefore
    range-partitioned on (key, order) into balanced slices whose boundaries
    Spark samples, so a hot key is spread over many tasks.  Inside each
    (slice, key) windows give row numbers and neighbours; a per-(slice, key)
    summary (at most one row per slice) gives the rows before the slice, the
    last row of the previous slice and the first row of the next one.  The
    slices are checkpointed so that every use sees the same boundaries.
    """
    versions = distinct_versions(changes)
    order = [*change_order(versions, newest_first=False), F.col("__tie")]
    needed = dict.fromkeys([KEY, SEQUENCE_HEX, OPERATION, *(c for c in TIE_BREAKERS if c in versions.columns), *carry, *keep])
    versions = versions.select(*needed, F.xxhash64(*versions.columns).alias("__tie"))
    n = slices or _default_slices(versions)
    sliced = reliable_checkpoint(
        versions.repartitionByRange(n, F.col(KEY).asc_nulls_first(), *order).withColumn(
            "__slice", F.spark_partition_id()
        )
    )
    w = Window.partitionBy("__slice", KEY).orderBy(*order)
    local = sliced.select(
        "*",
        F.row_number().over(w).alias("__rn"),
        F.count(F.lit(1)).over(Window.partitionBy("__slice", KEY)).alias("__n"),
        *[F.lag(c).over(w).alias(f"__lprev_{c}") for c in carry],
        *[F.lead(c).over(w).alias(f"__lnext_{c}") for c in carry],
    )
    firsts = local.where(F.col("__rn") == 1).select(
        "__slice", KEY, "__n", *[F.col(c).alias(f"__first_{c}") for c in carry]
    )
    lasts = local.where(F.col("__rn") == F.col("__n")).select(
        "__slice", KEY, *[F.col(c).alias(f"__last_{c}") for c in carry]
    )
    per_slice = firsts.join(lasts, ["__slice", KEY])
    ws = Window.partitionBy(KEY).orderBy("__slice")
    bridges = per_slice.select(
        "__slice",
        KEY,
        F.coalesce(F.sum("__n").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset"),
        F.lead("__slice").over(ws).isNull().alias("__last_slice"),
        *[F.lag(f"__last_{c}").over(ws).alias(f"__bprev_{c}") for c in carry],
        *[F.lead(f"__first_{c}").over(ws).alias(f"__bnext_{c}") for c in carry],
    )
    joined = local.join(bridges, ["__slice", KEY])
    first_in_slice = F.col("__rn") == 1
    last_in_slice = F.col("__rn") == F.col("__n")
    out = joined.select(
        *needed,
        (F.col("__rn") + F.col("__offset")).cast("int").alias("version_number"),
        *[F.when(first_in_slice, F.col(f"__bprev_{c}")).otherwise(F.col(f"__lprev_{c}")).alias(f"__prev_{c}")
          for c in carry],
        *[F.when(last_in_slice, F.col(f"__bnext_{c}")).otherwise(F.col(f"__lnext_{c}")).alias(f"__next_{c}")
          for c in carry],
        (last_in_slice & F.col("__last_slice")).alias("is_current"),
    )
    return out


def version_history(
    changes: DataFrame, payload: tuple[str, ...] = ("policy_status", "term_premium"), slices: int | None = None
) -> DataFrame:
    """Every version of every entity with the interval in which it was newest.

    ``valid_from`` is the change's source time; ``valid_to`` the next version's
    ``valid_from`` (NULL for the last, and possibly earlier than ``valid_from``
    where sequence and time disagree).
    """
    linked = linked_versions(changes, ("gwcbi___payload_ts_ms",), slices, payload)
    return linked.select(
        KEY,
        "version_number",
        SEQUENCE_HEX,
        OPERATION,
        *payload,
        epoch_ms_to_utc("gwcbi___payload_ts_ms").alias("valid_from"),
        epoch_ms_to_utc("__next_gwcbi___payload_ts_ms").alias("valid_to"),
        "is_current",
        delete_flag(OPERATION).alias(DELETE_FLAG),
    )


def status_transitions(changes: DataFrame, status: str = "policy_status", slices: int | None = None) -> DataFrame:
    """Counts of moves from one status to the next between consecutive versions."""
    linked = linked_versions(changes, (status,), slices)
    return (
        linked.select(F.col(f"__prev_{status}").alias("from_status"), F.col(status).alias("to_status"))
        .where(F.col("from_status").isNotNull() & F.col("to_status").isNotNull())
        .groupBy("from_status", "to_status")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and read it back.

    The folder is the shared one the cluster names in ``spark.checkpoint.dir``;
    without it there is nowhere safe to write, and the job stops.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder: this job checkpoints its slices")
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def out_of_order_changes(changes: DataFrame, slices: int | None = None) -> DataFrame:
    """Changes that arrived after a change of the same key with a greater sequence.

    Ordered by (sequence, arrival) descending, the rows before a change are
    those with a greater sequence, plus equal-sequence rows that arrived no
    earlier.  The latter can never have a smaller arrival time, so the minimum
    arrival over the preceding rows is smaller than the change's own arrival
    exactly when a newer change arrived first.

    A key may hold a large share of all rows, so its history is not kept in
    one task.  The rows are range-partitioned on (key, sequence, arrival) into
    ``slices`` balanced slices (Spark samples the boundaries, so a hot key is
    cut into many slices).  Inside each (slice, key) a running minimum over
    the preceding rows is taken; the minimum of later slices of the same key
    comes from a per-(slice, key) summary, which holds at most one row per
    slice, and is joined back.
    """
    versions = distinct_versions(changes).select(KEY, SEQUENCE_HEX, OPERATION, "gwcbi___connector_ts_ms")
    conn = F.col("gwcbi___connector_ts_ms")
    seq = sequence_key()
    n = slices or int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The slice number is read once and kept: the boundaries come from a
    # sample, and both uses below must see the same slices.
    sliced = (
        versions.repartitionByRange(n, F.col(KEY).asc_nulls_first(), seq.desc(), conn.desc())
        .withColumn("__slice", F.spark_partition_id())
    )
    sliced = reliable_checkpoint(sliced)
    in_slice = (
        Window.partitionBy("__slice", KEY).orderBy(seq.desc(), conn.desc()).rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = sliced.withColumn("__min_before", F.min(conn).over(in_slice))
    summary = sliced.groupBy("__slice", KEY).agg(F.min(conn).alias("__slice_min"))
    # Slices are numbered in sort order, so for one key a smaller slice number
    # holds greater sequences: the rows before a slice are in the slices below it.
    earlier = summary.select(
        "__slice",
        KEY,
        F.min("__slice_min").over(
            Window.partitionBy(KEY).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("__min_earlier_slices"),
    )
    joined = flagged.join(earlier, ["__slice", KEY], "left")
    next_min = F.least(F.col("__min_before"), F.col("__min_earlier_slices"))
    return joined.where(next_min < conn).select(KEY, SEQUENCE_HEX, OPERATION, epoch_ms_to_utc(conn).alias("arrived_at"))


def new_entities_per_day(changes: DataFrame, initial_width: int = 8) -> DataFrame:
    """Entities first seen per UTC day of their earliest source time.

    ``initial_load_ids`` counts those whose earliest change has a sequence of at
    most ``initial_width`` characters, the mark of an initial-load change.
    """
    first = keep_first(
        changes.where(F.col(KEY).isNotNull()).select(KEY, SEQUENCE_HEX, "gwcbi___payload_ts_ms"),
        [KEY],
        [F.col("gwcbi___payload_ts_ms").asc(), sequence_key().asc()],
    )
    return first.groupBy(F.to_date(epoch_ms_to_utc("gwcbi___payload_ts_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("new_ids"),
        F.count_if(F.length(SEQUENCE_HEX) <= initial_width).alias("initial_load_ids"),
    )
