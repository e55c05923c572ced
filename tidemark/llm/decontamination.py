"""Test items inside training documents, by MinHash containment search.

A short item can lie anywhere in a long document, so similarity of whole texts says nothing.  Of each item
the lowest hashes of its shingles are kept, and their number depends on the item's size: just so many that
a document which contains the set share of the item must hold at least one of them.  One pass over the
documents finds those that do; their shingles in common with the item are then counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text_arrays import NOT_ALPHANUMERIC, lists_of, runs_of_texts
from tidemark.llm.url_filter import Cascade, bloom_filter
from tidemark.operators.history import reliable_checkpoint

WORDS = 5
#: Shorter items only match a document made of nothing else: two words in common say nothing.
LEAST_WORDS = 3
#: Quotation marks, dashes and the like beyond ASCII part words too.
PUNCTUATION = r"[\p{P}\p{Z}\p{S}&&[^\x00-\x7F]]"
#: Largest Bloom filter in bits; with more items it lets more shingles pass, which the join then drops.
FILTER_BITS = 1 << 30


def _plain(text: str) -> Column:
    return F.regexp_replace(text, PUNCTUATION, " ").alias(text)


def item_shingles(items: DataFrame, contained: float) -> DataFrame:
    """``item_id``, ``words`` in a shingle, ``size`` (distinct shingles), ``shingle`` and ``lowest``, whether it is in the item's MinHash sketch."""
    kind = items.schema["item_id"].dataType.simpleString()

    def batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = [t for _, t in runs_of_texts(rows["text"], lower=True)]
            sets = [s for t in texts for s in t.shingle_sets(WORDS, NOT_ALPHANUMERIC)]
            words = np.concatenate([np.zeros(0, int), *(np.minimum(t.pieces(NOT_ALPHANUMERIC)[2], WORDS) for t in texts)])
            sketch = [len(s) - ceil(contained * len(s)) + 1 if len(s) else 0 for s in sets]
            arrays = [rows["item_id"], pa.array(words, pa.int32()), pa.array(sketch, pa.int32()), lists_of(sets)]
            yield pa.RecordBatch.from_arrays(arrays, ["item_id", "words", "sketch", "shingles"])

    sets = items.select("item_id", _plain("text")).mapInArrow(batch, f"item_id {kind}, words int, sketch int, shingles array<long>")
    # The arrays are sorted as unsigned numbers, so their first elements are the lowest hashes.
    return sets.select("item_id", "words", "sketch", F.size("shingles").alias("size"), F.posexplode("shingles").alias("at", "shingle")).select(
        "item_id", "words", "size", "shingle", (F.col("at") < F.col("sketch")).alias("lowest")
    )


def find_leaks(docs: DataFrame, items: DataFrame, contained: float = 0.8, rows_to_broadcast: int = 500_000) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` where the document holds at least the share ``contained`` of the item.

    Counts distinct runs of 5 words of letters and digits, upper and lower case alike: ``shared`` of the
    item's ``size``.  An item of three or four words is one run of its own length; one with fewer only matches a
    document that consists of the same words.
    Null and empty texts match nothing; documents with equal ``doc_id`` count as one; other columns are
    ignored.  No pair is missed.
    """
    shingles = reliable_checkpoint(item_shingles(items, contained))
    count, lowest = shingles.agg(F.count(F.lit(1)), F.count_if("lowest")).first()
    every = Cascade([bloom_filter(shingles.select(F.col("shingle").alias("key")), count, most_bits=FILTER_BITS)])
    sketches = Cascade([bloom_filter(shingles.where("lowest").select(F.col("shingle").alias("key")), lowest, most_bits=FILTER_BITS)])
    short = [r["words"] for r in shingles.where(F.col("words").between(LEAST_WORDS, WORDS - 1)).select("words").distinct().collect()]
    kind = docs.schema["doc_id"].dataType.simpleString()

    def batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for row, texts in runs_of_texts(rows["text"], lower=True):
                found = [texts.shingles(n, NOT_ALPHANUMERIC) for n in (WORDS, *short)]
                runs = np.concatenate([f[0] for f in found])
                owner = np.concatenate([np.repeat(np.arange(len(texts)), f[1]) for f in found])
                candidate = np.zeros(len(texts), bool)
                candidate[owner[sketches.passed(runs) > 0]] = True
                inside = np.flatnonzero(candidate[owner])
                inside = inside[every.passed(runs[inside]) > 0]
                inside = inside[np.argsort(owner[inside], kind="stable")]
                found = np.flatnonzero(np.bincount(owner[inside], minlength=len(texts)))
                if len(found):
                    sets = np.split(runs[inside], np.flatnonzero(np.diff(owner[inside])) + 1)
                    ids = rows["doc_id"].take(pa.array(found + row))
                    yield pa.RecordBatch.from_arrays([ids, lists_of([np.unique(s) for s in sets])], ["doc_id", "shingles"])

    hits = docs.select("doc_id", _plain("text")).mapInArrow(batch, f"doc_id {kind}, shingles array<long>").select("doc_id", F.explode("shingles").alias("shingle"))
    return (
        hits.join(F.broadcast(shingles) if count <= rows_to_broadcast else shingles, "shingle")
        .groupBy("doc_id", "item_id", "size")
        .agg(F.count_distinct("shingle").alias("shared"), F.max("lowest").alias("lowest"))
        .where(F.col("lowest") & (F.col("shared") >= F.ceil(F.col("size") * F.lit(contained))))
        .select("doc_id", "item_id", "shared", "size")
    )
