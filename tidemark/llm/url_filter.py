"""URL rules looked up in a cascade of Bloom filters.

A rule names a host and a path prefix, such as ``example.net/en/``.  Every URL asks for the few keys that
could be such a rule.  A Bloom filter over the rules answers without a join, but not always rightly; so
the second filter holds the keys of this corpus for which the first one errs, the third holds the rules
for which the second errs, and so on until none is left.  The number of filters that a key passes then
tells exactly whether it is a rule, for every key of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text_arrays import mix
from tidemark.operators.history import reliable_checkpoint

BITS_PER_KEY = 16
PROBES = 6
#: Bits in one row of Spark's bitmap functions.
_PAGE_BITS = 1 << 15


@dataclass
class Cascade:
    """Bloom filters by turns over listed keys and over errors; ``levels`` holds their bits."""

    levels: list[np.ndarray] = field(default_factory=list)

    def passed(self, keys: np.ndarray) -> np.ndarray:
        """How many filters in a row each key (a 64-bit hash) passes."""
        count = np.zeros(len(keys), np.int64)
        alive = np.arange(len(keys))
        for depth, bits in enumerate(self.levels):
            for i in range(PROBES):
                place = probe(keys[alive], depth * PROBES + i, len(bits) * 8)
                alive = alive[(bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1]
            count[alive] = depth + 1
        return count

    def contains(self, key: Column) -> Column:
        """Whether a key column (its 64-bit hash) is listed; null is not."""

        @F.pandas_udf("boolean")
        def listed(keys: pd.Series) -> pd.Series:
            present = keys.notna().to_numpy()
            return pd.Series((self.passed(keys.fillna(0).to_numpy(np.int64)) % 2 == 1) & present)

        return listed(key)


def probe(keys: np.ndarray, number: int, bits: int) -> np.ndarray:
    """The place of each key for one of the independent hash functions."""
    spread = mix(keys.astype(np.int64).view(np.uint64) + mix(np.full(1, number + 1, np.uint64)))
    return (spread % np.uint64(bits)).astype(np.int64)


def bloom_filter(keys: DataFrame, count: int, depth: int = 0, most_bits: int = 1 << 33) -> np.ndarray:
    """The filter's bits, gathered by Spark; their number follows ``count``, the number of keys, up to ``most_bits``."""
    bits = -(-max(min(count * BITS_PER_KEY, most_bits), 1) // _PAGE_BITS) * _PAGE_BITS

    @F.pandas_udf("array<long>")
    def places(hashes: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack([probe(hashes.to_numpy(np.int64), depth * PROBES + i, bits) for i in range(PROBES)], axis=1)))

    pages = (
        keys.select(F.explode(places("key")).alias("place"))
        .groupBy(F.floor(F.col("place") / _PAGE_BITS).alias("page"))
        .agg(F.bitmap_construct_agg(F.col("place") % _PAGE_BITS).alias("bits"))
    )
    out = np.zeros(bits // 8, np.uint8)
    for page, data in pages.collect():
        out[page * _PAGE_BITS // 8 :][: len(data)] = np.frombuffer(data, np.uint8)
    return out


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """Filters that tell the ``listed`` keys from all others of ``universe``; both have one column ``key``."""
    cascade = Cascade()
    # Errors of the last filter are sought among the keys that the one before it holds, at first the universe.
    inside, outside = listed.where("key IS NOT NULL").distinct(), universe.where("key IS NOT NULL")
    while count := inside.count():
        cascade.levels.append(bloom_filter(inside, count, len(cascade.levels)))
        depth = len(cascade.levels)
        level = Cascade(list(cascade.levels))
        hit = F.pandas_udf(lambda keys: pd.Series(level.passed(keys.to_numpy(np.int64)) == depth), "boolean")
        errors = outside.where(hit("key")).distinct().join(inside, "key", "left_anti")
        inside, outside = reliable_checkpoint(errors), inside
    return cascade


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (after ``://``, A-Z in lower case) and path (up to ``?`` or ``#``); both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(text, parts, 1), upper, upper.lower()), F.regexp_extract(text, parts, 2)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", max_filtered_rules: int = 50_000_000) -> DataFrame:
    """``pages`` (``page_id``, ``url``) with ``host``, ``path``, the matching ``rule`` and its ``verdict``.

    ``rules`` has ``rule`` (host, then a path prefix from its first ``/``) and ``verdict`` (``allow`` or
    ``block``; block wins if a rule has both).  A rule fits its host and all subdomains where the path
    starts with its own; the longest wins.  URLs without a rule, empty and null ones get ``default`` and a
    null rule.  Filters take 2 bytes for each rule; above ``max_filtered_rules`` rules they would be too
    large to send to every task, and a join gives the same result.  Repeated pages are judged one by one.  Other columns are ignored.
    """
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    rules = rules.where("rule IS NOT NULL").groupBy("rule").agg((F.max((F.col("verdict") == "block").cast("int")) == 1).alias("block"))
    # The shapes of rules: labels of the host and characters of the path.  They say which keys a URL has.
    rule_host = F.substring_index("rule", "/", 1)
    shapes = rules.select(F.size(F.split(rule_host, r"\.")).alias("labels"), (F.length("rule") - F.length(rule_host)).alias("chars")).distinct().collect()
    keys = [
        F.when(
            (F.length("path") >= chars) & (F.col("host") != ""),
            F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, chars)),
        )
        for labels, chars in shapes
    ]
    if not keys:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    if rules.count() > max_filtered_rules:
        # Host and path decide, whichever pages have them.
        asked = urls.select("host", "path", F.explode(F.array(*keys)).alias("rule")).distinct().join(rules, "rule")
        best = asked.groupBy("host", "path").agg(F.max(F.struct(F.length("rule"), "rule", "block")).alias("best"))
        found = urls.join(best, ["host", "path"], "left")
    else:
        asked = urls.select(F.explode(F.array(*keys)).alias("rule")).select(F.xxhash64("rule").alias("key")).where("rule IS NOT NULL")
        known = build_cascade(rules.select(F.xxhash64("rule").alias("key")), asked)
        blocked = build_cascade(rules.where("block").select(F.xxhash64("rule").alias("key")), rules.select(F.xxhash64("rule").alias("key")))
        matches = [
            F.when(known.contains(F.xxhash64(k)), F.struct(F.length(k).alias("length"), k.alias("rule"), blocked.contains(F.xxhash64(k)).alias("block")))
            for k in keys
        ]
        found = urls.withColumn("best", F.array_max(F.array(*matches)))
    verdict = F.when(F.col("best").isNull(), F.lit(default)).when(F.col("best.block"), "block").otherwise("allow")
    return found.select("page_id", "host", "path", F.col("best.rule").alias("rule"), verdict.alias("verdict"))
