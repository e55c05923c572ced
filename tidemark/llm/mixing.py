"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix has as many words as the corpus.  Each source's target follows its weight, up to a number of
repeats.  Targets become whole blocks of equally many words: the next block always goes to the source
with the highest quotient target / (2 * blocks + 1).  A source's blocks are dealt to its shards in the
same way, and each shard fills its quota from its own documents in a seeded order, so that no step needs
a whole source in one place.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.history import reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 32
DOCUMENTS_PER_SHARD = 20_000


def targets(sizes: Sequence[int], weights: Sequence[float], repeats: float) -> list[float]:
    """Share ``sum(sizes)`` by weight; what exceeds ``repeats`` times a size goes to the others by weight."""
    out = [0.0] * len(sizes)
    left, free = float(sum(sizes)), set(range(len(sizes)))
    while free and left > 0:
        share = left / sum(weights[i] for i in free)
        full = {i for i in free if share * weights[i] >= repeats * sizes[i]}
        for i in full or free:
            out[i] = repeats * sizes[i] if full else share * weights[i]
        if not full:
            break
        left -= sum(out[i] for i in full)
        free -= full
    return out


def apportion(votes: Sequence[float], seats: int) -> list[int]:
    """Sainte-Laguë: give each seat to the highest votes / (2 * seats won + 1); the first wins a tie."""
    total = float(sum(votes))
    if total <= 0:
        return [0] * len(votes)
    # No one gets fewer than this, so only the last few seats are dealt one at a time.
    won = [max(0, int(v / total * (seats - len(votes)))) for v in votes]
    queue = [(-v / (2 * n + 1), i) for i, (v, n) in enumerate(zip(votes, won)) if v > 0]
    heapq.heapify(queue)
    for _ in range(seats - sum(won)):
        _, i = queue[0]
        won[i] += 1
        heapq.heapreplace(queue, (-votes[i] / (2 * won[i] + 1), i))
    return won


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), repeats: int = 3, seed: int = 0
) -> DataFrame:
    """How many words of every document the mix takes.

    Sources in code point order, null last, weigh ``weights``, repeating.  Returns ``doc_id``, ``size``
    (words of the text; null: 0), ``source_size``, ``target`` (of its source) and ``taken``, which is at
    most ``repeats`` times the size: whole passes over the source's documents, then documents in seeded
    order until the quota is full, of which the last may be cut.  Same rows and seed, same result.
    Texts without words take no part, repeated rows count as so many documents, other columns are ignored.
    """
    rows = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    rows = reliable_checkpoint(rows)
    # One row for each source: it grows with the kinds of data, not with the documents.
    sources = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    sources.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in sources]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(sources))], repeats)
    blocks = apportion(wanted, round(sum(wanted) / BLOCK_WORDS))
    plan = docs.sparkSession.createDataFrame(
        [(r["source"], i, r["size"], float(wanted[i]), blocks[i]) for i, r in enumerate(sources)],
        "source string, source_no int, source_size long, target double, blocks long",
    )
    shards = sum(r["n"] for r in sources) // DOCUMENTS_PER_SHARD + 1
    dealt = (
        rows.withColumnRenamed("source", "name")
        .join(plan, F.col("name").eqNullSafe(F.col("source")))
        .withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(shards)))
    )

    def quotas(shard_sizes: pd.DataFrame) -> pd.DataFrame:
        shard_sizes = shard_sizes.sort_values("shard")
        won = apportion(shard_sizes["shard_size"].tolist(), int(shard_sizes["blocks"].iloc[0]))
        return shard_sizes.assign(quota=[n * BLOCK_WORDS for n in won])[["source_no", "shard", "shard_size", "quota"]]

    # A source has one row here for each shard.
    per_shard = (
        dealt.groupBy("source_no", "shard", "blocks")
        .agg(F.sum("size").alias("shard_size"))
        .groupBy("source_no")
        .applyInPandas(quotas, "source_no int, shard long, shard_size long, quota long")
    )
    order = Window.partitionBy("source_no", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    before = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    quota = F.least("quota", F.col("shard_size") * repeats)
    passes = F.coalesce(F.floor(F.try_divide(quota, F.col("shard_size"))), F.lit(0))
    rest = quota - passes * F.col("shard_size")
    return dealt.join(per_shard, ["source_no", "shard"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - before))).cast("long").alias("taken"),
    )
