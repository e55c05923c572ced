"""Profiles of raw changelogs: nulls, anomalies, copies, volume, keys and lag.

All of these are single-pass aggregations.  Spark combines each aggregate on
the map side before the shuffle, so a key holding a large share of the rows
does not load one task more than the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import OPERATION, SEQUENCE_HEX, epoch_ms_to_utc
from tidemark.operators.merge import KEY

# Operation codes: 1 delete, 2 insert, 4 update.
DELETE, INSERT, UPDATE = 1, 2, 4
# Placeholder creation time some producers write instead of a real one.
EPOCH_PLACEHOLDER = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def column_null_profile(df: DataFrame) -> DataFrame:
    """NULL count of every column, in table order, from one aggregation pass."""
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("ordinal"),
                F.lit(c).alias("column_name"),
                F.col(f"__n{i}").alias("null_rows"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return (
        agg.select(F.col("__total").alias("total_rows"), F.inline(rows))
        .select(
            "ordinal",
            "column_name",
            "null_rows",
            "total_rows",
            F.try_divide("null_rows", "total_rows").alias("null_share"),
        )
        .orderBy("ordinal")
        .drop("ordinal")
    )


def _anomaly_kinds(df: DataFrame) -> list[tuple[str, F.Column]]:
    seq = F.col(SEQUENCE_HEX)
    op = F.col(OPERATION)
    kinds = [
        ("NULL_ID", F.col(KEY).isNull()),
        ("NULL_OPERATION", op.isNull()),
        ("UNKNOWN_OPERATION", op.isNotNull() & ~op.isin(DELETE, INSERT, UPDATE)),
        ("NULL_SEQUENCE", seq.isNull()),
        ("LOWER_CASE_SEQUENCE", seq.rlike("[a-f]")),
        ("NOT_HEX_SEQUENCE", (seq == "") | seq.rlike("[^0-9A-Fa-f]")),
        ("TOO_WIDE_SEQUENCE", F.length(seq) > 32),
    ]
    if "createtime" in df.columns:
        kinds.append(("EPOCH_CREATETIME", F.col("createtime") == F.expr(EPOCH_PLACEHOLDER)))
    return kinds


def change_anomalies(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose bookkeeping would mislead the merge, per table and kind."""
    frames = []
    for name, df in tables.items():
        kinds = _anomaly_kinds(df)
        agg = df.agg(*[F.count_if(cond).alias(k) for k, cond in kinds])
        rows = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("rows")) for k, _ in kinds])
        frames.append(agg.select(F.lit(name).alias("table_name"), F.inline(rows)))
    return _union_all(frames).where(F.col("rows") > 0)


def redelivered_duplicates(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows received more than once (equal in every column, NULLs equal)."""
    frames = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
        frames.append(
            groups.agg(
                F.sum("__copies").cast("bigint").alias("total_rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.count_distinct(F.when(F.col("__copies") > 1, F.col(KEY))).alias("ids_affected"),
            ).select(
                F.lit(name).alias("table_name"),
                F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
                "distinct_rows",
                (F.coalesce("total_rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("extra_copies"),
                "ids_affected",
            )
        )
    return _union_all(frames)


def daily_change_volume(tables: dict[str, DataFrame]) -> DataFrame:
    """Changes per table and UTC day of arrival, by operation, with entities touched."""
    frames = []
    op = F.col(OPERATION)
    for name, df in tables.items():
        frames.append(
            df.groupBy(F.to_date(epoch_ms_to_utc("gwcbi___connector_ts_ms")).alias("day"))
            .agg(
                F.count(F.lit(1)).alias("changes"),
                F.count_if(op == INSERT).alias("inserts"),
                F.count_if(op == UPDATE).alias("updates"),
                F.count_if(op == DELETE).alias("deletes"),
                F.count_distinct(KEY).alias("ids"),
            )
            .select(F.lit(name).alias("table_name"), "*")
        )
    return _union_all(frames)


def hot_keys(changes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keys with most changes and their share of all rows.

    The per-key counts are combined map-side; only the top ``k`` reach the
    final ordering (``TakeOrderedAndProject``).  The total is a one-row
    aggregate broadcast to the ``k`` rows.
    """
    counts = changes.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("changes"))
    top = counts.orderBy(F.col("changes").desc(), F.col(KEY).asc()).limit(k)
    total = changes.agg(F.count(F.lit(1)).alias("__total"), F.lit(1).alias("__one"))
    ranked = top.withColumn("__one", F.lit(1)).join(F.broadcast(total), "__one")
    w = Window.partitionBy("__one").orderBy(F.col("changes").desc(), F.col(KEY).asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        KEY,
        "changes",
        (F.col("changes") / F.col("__total")).alias("share"),
    )


def key_change_frequency(tables: dict[str, DataFrame]) -> DataFrame:
    """How many keys have one distinct change, two, and so on, per table."""
    frames = []
    for name, df in tables.items():
        per_key = (
            df.where(F.col(KEY).isNotNull())
            .dropDuplicates()
            .groupBy(KEY)
            .agg(F.count(F.lit(1)).alias("changes"))
        )
        frames.append(
            per_key.groupBy("changes")
            .agg(F.count(F.lit(1)).alias("keys"))
            .select(F.lit(name).alias("table_name"), "changes", "keys")
        )
    return _union_all(frames)


def approx_distinct_keys(tables: dict[str, DataFrame], rsd: float = 0.02, buckets: int = 256) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL keys per table.

    Keys are split into ``buckets`` disjoint groups by a Murmur3 hash (the
    sketch itself uses xxHash64, so the two are independent).  Each group gets
    its own small sketch and the per-group estimates are summed: the groups
    share no key, so the sum estimates the whole count, its relative error
    shrinks with the number of groups, and the sketches merge across many
    reducers instead of all in one task.  Copies and row order cannot change
    the result.
    """
    frames = [
        df.where(F.col(KEY).isNotNull())
        .groupBy(F.pmod(F.hash(KEY), F.lit(buckets)).alias("__bucket"))
        .agg(F.approx_count_distinct(KEY, rsd).alias("__n"))
        .agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("distinct_ids"))
        .select(F.lit(name).alias("table_name"), "distinct_ids")
        for name, df in tables.items()
    ]
    return _union_all(frames)


def _lag_ms() -> F.Column:
    return F.col("gwcbi___connector_ts_ms") - F.col("gwcbi___payload_ts_ms")


def replication_lag_percentiles(tables: dict[str, DataFrame], accuracy: int = 2000) -> DataFrame:
    """Approximate p50, p90 and p99 of connector minus source time, in ms.

    ``percentile_approx`` keeps a mergeable sketch per task; the rank error is at
    most 1/accuracy of the row count (0.05% here, ten times inside a 0.5%
    tolerance), and every value is an actual lag.  The sketches of all tasks
    meet in one final merge, so their size, set by ``accuracy``, is kept small.
    """
    frames = []
    for name, df in tables.items():
        q = F.percentile_approx(_lag_ms(), [0.5, 0.9, 0.99], accuracy)
        frames.append(
            df.agg(q.alias("q")).select(
                F.lit(name).alias("table_name"),
                F.col("q")[0].cast("bigint").alias("p50_ms"),
                F.col("q")[1].cast("bigint").alias("p90_ms"),
                F.col("q")[2].cast("bigint").alias("p99_ms"),
            )
        )
    return _union_all(frames)


def replication_lag_hourly(tables: dict[str, DataFrame], late_seconds: float = 3600.0) -> DataFrame:
    """Exact lag statistics per table and UTC hour of source time."""
    frames = []
    for name, df in tables.items():
        lag_s = _lag_ms() / F.lit(1000.0)
        frames.append(
            df.groupBy(epoch_ms_to_utc(F.floor(F.col("gwcbi___payload_ts_ms") / 3_600_000) * 3_600_000).alias("hour_start"))
            .agg(
                F.count(F.lit(1)).alias("changes"),
                F.avg(lag_s).alias("avg_lag_s"),
                F.max(lag_s).alias("max_lag_s"),
                F.count_if(lag_s > late_seconds).alias("late_changes"),
            )
            .select(F.lit(name).alias("table_name"), "*")
        )
    return _union_all(frames)
