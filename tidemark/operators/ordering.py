"""Ordered look-ups across a whole table without a single-task global sort.

Ordering a whole table with one window puts every row in one task.  These
helpers order rows inside coarse time buckets (a day, an hour) in parallel and
fix up the bucket edges from a per-bucket summary that has one row per bucket,
so the work spreads over all tasks while the result equals a global ordering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(df: DataFrame, order_col: str, bucket: Column, out_col: str) -> DataFrame:
    """Add ``out_col``: the next greater-or-equal value of ``order_col`` in global order.

    ``bucket`` must be monotone in ``order_col`` (for example ``date_trunc`` of
    it).  Rows with a NULL ``order_col`` get NULL.
    """
    b = df.withColumn("__bucket", bucket)
    inside = b.withColumn(out_col, F.lead(order_col).over(Window.partitionBy("__bucket").orderBy(order_col)))
    firsts = b.where(F.col(order_col).isNotNull()).groupBy("__bucket").agg(F.min(order_col).alias("__first"))
    following = firsts.select(
        "__bucket", F.lead("__first").over(Window.orderBy("__bucket")).alias("__next_bucket_first")
    )
    return (
        inside.join(following, "__bucket", "left")
        .withColumn(
            out_col,
            F.when(F.col(order_col).isNotNull(), F.coalesce(out_col, "__next_bucket_first")),
        )
        .drop("__bucket", "__next_bucket_first")
    )


def asof_marker(rows: DataFrame, at: Column, markers: DataFrame, marker_col: str, unit: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the greatest ``marker_col`` value at or before ``at``.

    An as-of join of each row to the newest marker (for example a run start)
    that precedes it.  Rows and markers are unioned and ordered inside
    ``date_trunc(unit, …)`` buckets; a row whose bucket has no earlier marker
    takes the greatest marker of all earlier buckets from a per-bucket summary.
    """
    t, kind, mark, bkt = "__t", "__kind", "__mark", "__bucket"
    r = rows.withColumn(t, at).withColumn(kind, F.lit(1)).withColumn(mark, F.lit(None).cast(markers.schema[marker_col].dataType))
    m = markers.select(F.col(marker_col).alias(t), F.lit(0).alias(kind), F.col(marker_col).alias(mark)).where(
        F.col(t).isNotNull()
    )
    u = r.unionByName(m, allowMissingColumns=True).withColumn(bkt, F.date_trunc(unit, F.col(t)))
    running = Window.partitionBy(bkt).orderBy(F.col(t).asc_nulls_first(), F.col(kind)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    u = u.withColumn("__in_bucket", F.max(mark).over(running))
    buckets = u.groupBy(bkt).agg(F.max(mark).alias("__bucket_max"))
    earlier = buckets.select(
        bkt,
        F.max("__bucket_max").over(Window.orderBy(bkt).rowsBetween(Window.unboundedPreceding, -1)).alias("__before"),
    )
    return (
        u.where(F.col(kind) == 1)
        .join(earlier, bkt, "left")
        .withColumn(out_col, F.when(F.col(t).isNotNull(), F.coalesce("__in_bucket", "__before")))
        .drop(t, kind, mark, bkt, "__in_bucket", "__before")
    )
