"""Shards of near-equal bytes by sampled splitters.

Rows are put in one total order and the order is cut into shards of equal size.  Nothing is sorted in
one place: a size-weighted sample gives quantile splitters, the splitters deal the rows into many small
ranges, a key that overfills a range (one very common text) gets a range of its own, which is subdivided by
a second key, and the ranges' exact totals give every row its byte offset and its position in the whole order.
"""

from __future__ import annotations

from math import inf, nextafter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges for each shard, and the most rows that a range should hold.
RANGES_PER_SHARD = 8
ROWS_PER_RANGE = 1_000_000
#: Rows with one key stay in one shard if they take at most this part of it.
WHOLE_GROUP = 0.1
#: Sampled rows for each range; more give more even ranges.
SAMPLES_PER_RANGE = 16


def _below(value: Column, splitters: list[float]) -> Column:
    """How many of the sorted ``splitters`` are at most ``value``, by a search of two levels."""
    if not splitters:
        return F.lit(0)
    step = max(1, int(len(splitters) ** 0.5))
    groups = [splitters[i : i + step] for i in range(0, len(splitters), step)]
    group = F.size(F.filter(F.array(*[F.lit(g[0]) for g in groups]), lambda s: s <= value))
    inside = F.element_at(F.array(*[F.array(*[F.lit(s) for s in g]) for g in groups]), F.greatest(group, F.lit(1)))
    return F.greatest(group - 1, F.lit(0)) * step + F.size(F.filter(inside, lambda s: s <= value))


def assign_shards(
    rows: DataFrame, shards: int, size: Column, key: Column, tie: Column, seed: int = 0
) -> DataFrame:
    """Give every row a ``shard`` (0 to ``shards`` - 1) and a gapless ``slot`` in it, from 0.

    ``size`` is the row's weight in bytes (1 or more), ``key`` a number (rows with equal keys stay
    neighbours, and in one shard unless they take more than a tenth of it) and ``tie`` tells apart rows
    with equal keys.  A shard's bytes differ from the mean by less than a tenth or its largest row.  All input
    columns are kept; ``shard`` and ``slot`` replace columns of these names.  A null key counts as 0.
    Identical rows take neighbouring slots.  An empty table stays empty.  Only DataFrame functions run.
    """
    names = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    own = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"),
        size.cast("long").alias("bytes"),
        F.coalesce(key.cast("double"), F.lit(0.0)).alias("key"),
        F.xxhash64(tie, F.lit(seed)).alias("tie"),
    )
    total, count = own.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.count(F.lit(1))).first()
    if not count:
        return own.select("row.*", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    ranges = max(shards * RANGES_PER_SHARD, count // ROWS_PER_RANGE)

    # A row is drawn with a chance in proportion to its bytes; those above certainty weigh more.
    expected = F.col("bytes") * F.lit(ranges * SAMPLES_PER_RANGE / total)
    draw = F.pmod(F.xxhash64("key", "tie", F.lit(seed + 1)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    quantiles = [i / ranges for i in range(1, ranges)]
    (splitters,) = (
        own.where(draw < expected)
        .agg(F.percentile("key", F.array(*map(F.lit, quantiles)), F.greatest(F.lit(1), F.round(expected)).cast("long")))
        .first()
    )
    dealt = own.withColumn("range", _below(F.col("key"), sorted(set(splitters or []))))

    # The hot keys of overfull ranges get ranges of their own, subdivided by the second key, which is spread evenly.
    fair = total // ranges + 1
    overfull = [r["range"] for r in dealt.groupBy("range").agg(F.sum("bytes").alias("bytes")).where(F.col("bytes") > 2 * fair).collect()]
    hot = {}
    if overfull:
        by_key = dealt.where(F.col("range").isin(overfull)).groupBy("key").agg(F.sum("bytes").alias("bytes"))
        # Each has more than a fair range's bytes, so there are fewer of them than ranges.
        hot = {r["key"]: int(-(-r["bytes"] // fair)) for r in by_key.where(F.col("bytes") > fair).collect()}
    if hot:
        splitters = sorted({*(splitters or []), *hot, *(nextafter(k, inf) for k in hot)})
        dealt = own.withColumn("range", _below(F.col("key"), splitters))
        parts = F.create_map(*[F.lit(x) for k, n in hot.items() for x in (splitters.index(k) + 1, n)])
        spread = F.pmod("tie", F.lit(1 << 30)) / F.lit(float(1 << 30))
        part = F.floor(spread * F.coalesce(parts[F.col("range")], F.lit(1))).cast("int")
    else:
        part = F.lit(0)
    dealt = dealt.withColumn("part", part)

    whole_order = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        dealt.groupBy("range", "part")
        .agg(F.sum("bytes").alias("b"), F.count(F.lit(1)).alias("n"))
        .select(
            "range",
            "part",
            F.coalesce(F.sum("b").over(whole_order), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("n").over(whole_order), F.lit(0)).alias("rows_before"),
        )
    )
    inside = Window.partitionBy("range", "part").orderBy("key", "tie", "bytes")
    start = F.col("bytes_before") + F.sum("bytes").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("bytes")
    # A small group goes where it begins, so no boundary cuts it.
    group = Window.partitionBy("range", "part", "key")
    small = F.sum("bytes").over(group) <= F.lit(WHOLE_GROUP * total / shards)
    # One row for each range, so its size is bounded by the number of ranges.
    placed = dealt.join(F.broadcast(before), ["range", "part"]).withColumn("start", start)
    placed = placed.withColumn("start", F.when(small, F.min("start").over(group)).otherwise(F.col("start"))).select(
        "row",
        F.floor(F.col("start") / F.lit(total / shards)).cast("int").alias("at"),
        (F.col("rows_before") + F.row_number().over(inside) - 1).alias("position"),
    )
    placed = placed.withColumn("at", F.least("at", F.lit(shards - 1)))
    firsts = placed.groupBy("at").agg(F.min("position").alias("first"))
    return placed.join(F.broadcast(firsts), "at").select(
        "row.*", F.col("at").alias("shard"), (F.col("position") - F.col("first")).alias("slot")
    )


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Documents in ``shards`` shards of near-equal UTF-8 bytes, 16 more for each row; equal texts are neighbours."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(16)
    return assign_shards(docs, shards, size, F.xxhash64("text"), F.struct("doc_id"))
