"""Near-duplicate documents by SuperMinHash, banding, exact verification and union-find.

SuperMinHash gives each shingle a random permutation of ranks over the places of a signature.  A place
keeps the lowest rank and, within it, the lowest random number.  Ranks of one shingle are all different,
so signatures vary less than with independent hashes, and rank by rank can stop once every place is taken.
Documents that agree in one band of places are compared with their shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import lowest_connected
from tidemark.llm.text_arrays import joined, lists_of, mix, runs_of_texts
from tidemark.operators.history import reliable_checkpoint

#: A prime number of places, so that multiples of any step visit each once.
PLACES = 151
ROWS = 5
BANDS = PLACES // ROWS
#: Buckets of up to this many documents that differ from a central one in the same shingle are compared pair by pair;
#: four times as many in each further pass, so that the number of passes grows with the logarithm of a group.
FEW = 32


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signatures, one row per set of hashes; an empty set has only the highest number."""
    hashes = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    out = np.full(len(sets) * PLACES, np.uint64(0xFFFFFFFFFFFFFFFF))
    # The element's permutation: its place of rank j is start + j * step.
    place = (mix(hashes + np.uint64(1)) % np.uint64(PLACES)).astype(np.int64)
    step = (mix(hashes + np.uint64(2)) % np.uint64(PLACES - 1)).astype(np.int64) + 1
    for rank in range(PLACES):
        draw = mix(hashes ^ mix(np.full(1, rank + 3, np.uint64))) >> np.uint64(8)
        np.minimum.at(out, owner * PLACES + place, np.uint64(rank << 56) | draw)
        unfinished = (out.reshape(-1, PLACES) == np.uint64(0xFFFFFFFFFFFFFFFF)).any(axis=1)
        left = unfinished[owner]
        if not left.any():
            break
        hashes, owner, step = hashes[left], owner[left], step[left]
        place = (place[left] + step) % PLACES
    return out.reshape(-1, PLACES)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash per band of ``ROWS`` places, different between bands."""
    parts = signature[:, : BANDS * ROWS].reshape(len(signature), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for i in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return keys


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, the size of the shingle set, two fingerprints of it and its band keys."""

    def batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for row, texts in runs_of_texts(rows["text"], lower=True):
                sets = texts.shingle_sets(words)
                prints = [np.array([f(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64) for f in (mix, lambda s: mix(~s))]
                keys = [k if len(s) else k[:0] for k, s in zip(band_keys(signatures(sets)), sets)]
                columns = [pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, prints), lists_of(keys)]
                yield pa.RecordBatch.from_arrays([rows["doc_id"].slice(row, len(texts)), *columns], ["doc_id", "n_shingles", "print1", "print2", "bands"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        batch, "doc_id long, n_shingles long, print1 long, print2 long, bands array<long>"
    )


def _shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    def batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for row, texts in runs_of_texts(rows["text"], lower=True):
                sets = lists_of(texts.shingle_sets(words))
                yield pa.RecordBatch.from_arrays([rows["doc_id"].slice(row, len(texts)), sets], ["doc", "shingles"])

    return docs.mapInArrow(batch, "doc long, shingles array<long>")


def _differences(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare documents (``node``) with a central one (``up``) by their whole shingle sets.

    Besides ``linked``, whether the two are similar enough, it returns shingles that only one of them has, if
    ``more`` asks for them.  Two documents differ from each other where just one of them differs from the
    central one.  So if they are similar and not both linked with it, they share so many of these
    differences that one is among the first ``sure`` of either (or, if one of them is linked, among the
    first ``sure`` of that one and all listed ones of the other).
    """

    def batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            linked, first, sure = [], [], []
            for more, a, b in zip(rows["more"].to_pylist(), rows["a"], rows["b"]):
                a, b = a.values.to_numpy(), b.values.to_numpy()
                extra = np.setdiff1d(a, b, assume_unique=True)
                both = len(a) - len(extra)
                n = len(a) + len(b) - 2 * both
                linked.append(100 * both >= percent * (n + both))
                # More than this many differences are shared with any similar document that is not linked.
                shared = (n * (100 + percent) + (100 - percent) * (len(b) - len(a))) // (2 * (100 + percent))
                # A similar document lacks no more than this many.
                most = len(a) * (100 - percent) // percent + 1
                sure.append(min(n - shared, most))
                listed = (sure[-1] if linked[-1] else most) if more else 0
                # Additions come first: they are rarer than omissions.
                first.append(np.concatenate([np.sort(extra), np.setdiff1d(b, a, assume_unique=True)])[:listed])
            columns = [rows["node"], rows["up"], pa.array(linked, pa.bool_()), lists_of(first), pa.array(sure, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["node", "up", "linked", "differences", "sure"])

    one = pairs.join(sets.select(F.col("doc").alias("node"), F.col("shingles").alias("a")), "node")
    two = one.join(sets.select(F.col("doc").alias("up"), F.col("shingles").alias("b")), "up")
    return two.mapInArrow(batch, "node long, up long, linked boolean, differences array<long>, sure int")


def group_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, ids_to_broadcast: int = 5_000_000) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Two texts (A-Z as a-z, words between ASCII white space) are linked if ``percent`` of all their
    distinct runs of ``words`` words are common to both.  ``component_id`` is the smallest ``doc_id`` that
    links lead to; ``kept`` is true for that document alone.  A text with fewer words has one run; one
    without words, or null, is linked with nothing, and neither is a row without ``doc_id``.  Other
    columns are ignored.

    Documents with equal sets are one from the start.  Within a band's bucket all members are compared
    with its most central one, never all with all.  Those that differ from it in the same shingle then form
    smaller buckets, and so on until few members are left or all are connected.  Documents with too many
    shingles of their own to be similar to any other are left out.  No similar pair of a bucket is lost.
    """
    sketches = reliable_checkpoint(_sketches(docs, words))
    same = ["n_shingles", "print1", "print2"]
    distinct = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(F.min(F.struct("doc_id", "bands")).alias("first"))
    members = distinct.select(F.explode("first.bands").alias("bucket"), F.col("first.doc_id").alias("doc"), "n_shingles")
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = reliable_checkpoint(members.join(shared, "bucket"))

    wanted = reliable_checkpoint(members.select(F.col("doc").alias("doc_id")).distinct())
    if wanted.count() <= ids_to_broadcast:
        wanted = F.broadcast(wanted)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = reliable_checkpoint(_shingle_sets(texts.join(wanted, "doc_id", "left_semi"), words))

    # Shingles that no other candidate has bound from above what a document can have in common with any.
    shingles = sets.select("doc", F.explode("shingles").alias("shingle")).groupBy("shingle")
    own = shingles.agg(F.count(F.lit(1)).alias("n"), F.min("doc").alias("doc")).where("n = 1").groupBy("doc").agg(F.count(F.lit(1)).alias("own"))
    members = reliable_checkpoint(members.join(own, "doc", "left").withColumn("own", F.coalesce("own", F.lit(0))))

    def could_link(common: Column, size: Column, other: Column) -> Column:
        return 100 * common >= percent * (size + other - common)

    roots = docs.sparkSession.createDataFrame([], "node long, root long")
    # A document that shares many large buckets is central to its group.
    known = reliable_checkpoint(members.groupBy("doc", "n_shingles", "own").agg(F.sum("n").alias("near")))
    members = members.select("bucket", "doc").join(known, "doc").withColumns({"root": F.col("doc"), "linked": F.lit(False), "sure": F.lit(True)})
    pairwise = 0
    while True:
        # A document is done if even the smallest one of its bucket is too large for what they can share.
        buckets = members.groupBy("bucket").agg(
            F.min("n_shingles").alias("smallest"), F.min("root").alias("a"), F.max("root").alias("b"), F.bool_or("linked").alias("any_linked")
        )
        common = F.col("n_shingles") - F.col("own")
        members = members.join(buckets.where("a != b").drop("a", "b"), "bucket").where("sure OR any_linked")
        members = reliable_checkpoint(members.where(could_link(common, F.col("n_shingles"), F.greatest("smallest", common))))
        if members.isEmpty():
            break
        # The order is the same in all buckets, so that the members of new buckets all come after the central
        # document of the old one, and the loop ends.
        central = F.min(F.struct((-F.col("near")).alias("near"), F.col("doc").alias("up")))
        central = members.groupBy("bucket").agg(central.alias("central"), F.count(F.lit(1)).alias("n")).where("n > 1")
        star = members.join(central.where(F.col("n") > pairwise).select("bucket", "central.up", (F.col("n") > 2).alias("more")), "bucket")
        pairs = star.where("doc != up").select(F.col("doc").alias("node"), "up", "more")
        if pairwise:
            few = members.join(central.where(F.col("n") <= pairwise).select("bucket"), "bucket")
            few = few.select("bucket", "doc", "root", "n_shingles", common.alias("common"), "linked", "sure")
            other = few.select("bucket", *[F.col(c).alias(f"up_{c}") for c in few.columns[1:]])
            two = few.join(other, "bucket").where("doc > up_doc AND root != up_root AND (sure AND up_sure OR linked OR up_linked)")
            two = two.where(could_link(F.least("common", "up_common"), F.col("n_shingles"), F.col("up_n_shingles")))
            pairs = pairs.union(two.select("doc", "up_doc", F.lit(False)))
        pairs = pairs.groupBy("node", "up").agg(F.bool_or("more").alias("more"))
        compared = reliable_checkpoint(_differences(pairs, sets, percent))
        roots = lowest_connected(roots.union(compared.where("linked").select("node", "up")).withColumnRenamed("root", "up"))
        members = (
            compared.select(F.col("node").alias("doc"), "up", "linked", F.col("sure").alias("n_sure"), F.posexplode("differences").alias("at", "shingle"))
            .select(F.xxhash64("up", "shingle").alias("bucket"), "doc", "linked", (F.col("at") < F.col("n_sure")).alias("sure"))
            .join(known, "doc")
            .join(roots.withColumnRenamed("node", "doc"), "doc", "left")
            .withColumn("root", F.coalesce("root", "doc"))
        )
        pairwise = max(FEW, 4 * pairwise)

    firsts = distinct.select(*same, F.col("first.doc_id").alias("node")).join(roots, "node", "left")
    component = F.coalesce("root", "node", "doc_id")
    return (
        sketches.drop("bands")
        .join(firsts, same, "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
