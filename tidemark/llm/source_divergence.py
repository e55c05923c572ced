"""How the sources of a language differ in their words, by a quadtree over the matrix of counts by source and term.

Most sources lack most terms, so most of the matrix is zero.  A K-squared quadtree cuts it into K x K quadrants, again
and again, and stores only those with a count.  Two sources are compared by walking down both of their bands at once:
where both are empty, all cells have the same two prices, so the whole quadrant is priced by one product; only
leaves with counts are compared cell by cell, for all pairs of their sources together.

Terms are dealt into blocks of columns and sources into bands, so one task holds a part of bounded size; Spark adds the
parts.  All arithmetic is in whole numbers and exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text_arrays import runs_of_texts, strings_at
from tidemark.operators.history import reliable_checkpoint

#: Letters A-Z, a-z and all bytes of other characters make up terms.
NOT_TERM = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
#: Prices are shares in billionths.
UNIT = 1_000_000_000

#: Quadrants on each side of a node, and sources and terms of a leaf.
K, LEAF_SOURCES, LEAF_TERMS = 4, 4, 256
#: Terms and sources of the largest matrix in one task.
BLOCK_TERMS, BAND_SOURCES = 16_384, 128


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, source and term of a run of texts: occurrences and documents.

    Texts of one source stand together, so a run holds most of what can be added up, in little memory.
    """
    for rows in batches:
        rows = rows.sort_by([("lang", "ascending"), ("source", "ascending")])
        lang, source = rows["lang"].dictionary_encode(), rows["source"].dictionary_encode()
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        for row, texts in runs_of_texts(rows["text"], lower=True):
            start, end, counts = texts.pieces(NOT_TERM)
            if not len(start):
                continue
            text = np.repeat(np.arange(row, row + len(texts)), counts)
            term = texts.hashes.of(start, end)
            order = np.lexsort((text, term, group[text]))
            text, term = text[order], term[order]
            new_term = (np.diff(group[text], prepend=-1) != 0) | (np.diff(term, prepend=~term[:1]) != 0)
            new_doc = new_term | (np.diff(text, prepend=-1) != 0)
            new = np.flatnonzero(new_term)
            langs, sources = np.divmod(group[text[new]], len(source.dictionary))
            yield pa.RecordBatch.from_arrays(
                [
                    lang.dictionary.take(pa.array(langs)),
                    source.dictionary.take(pa.array(sources)),
                    strings_at(texts.data, start[order[new]], end[order[new]]),
                    pa.array(np.diff(new, append=len(text))),
                    pa.array(np.add.reduceat(new_doc, new, dtype=np.int64)),
                ],
                ["lang", "source", "term", "n", "docs"],
            )


def _gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class CountTree:
    """Prices of ``terms`` columns for the sources with the prices ``zero`` of absent terms; only quadrants with counts are stored."""

    def __init__(self, zero: np.ndarray, terms: int, source: np.ndarray, term: np.ndarray, price: np.ndarray):
        self.zero, self.terms = zero, terms
        self.levels = 0
        while LEAF_SOURCES * K**self.levels < len(zero) or LEAF_TERMS * K**self.levels < terms:
            self.levels += 1
        #: For each level from the leaves up, the quadrants with a count.
        self.filled: list[set[tuple[int, int]]] = []
        i, j = source // LEAF_SOURCES, term // LEAF_TERMS
        self.leaves: dict[tuple[int, int], np.ndarray] = {}
        order = np.lexsort((j, i))
        cuts = np.flatnonzero((np.diff(i[order], prepend=-1) != 0) | (np.diff(j[order], prepend=-1) != 0))
        for part in np.split(order, cuts[1:]) if len(order) else []:
            at = int(i[part[0]]), int(j[part[0]])
            leaf = self.leaves[at] = self._empty_leaf(*at)
            leaf[source[part] % LEAF_SOURCES, term[part] % LEAF_TERMS] = price[part]
        keys = set(self.leaves)
        for _ in range(self.levels + 1):
            self.filled.append(keys)
            keys = {(a // K, b // K) for a, b in keys}

    def _empty_leaf(self, i: int, j: int) -> np.ndarray:
        zero = self.zero[i * LEAF_SOURCES : (i + 1) * LEAF_SOURCES]
        return np.repeat(zero[:, None], min(LEAF_TERMS, self.terms - j * LEAF_TERMS), axis=1)

    def gaps(self) -> np.ndarray:
        """The sum of gaps over all terms for each pair of sources, the first before the second."""
        total = np.zeros((len(self.zero), len(self.zero)), np.int64)
        self._walk(total, self.levels, 0, 0, 0)
        return np.triu(total, 1)

    def _walk(self, total: np.ndarray, level: int, a: int, b: int, j: int) -> None:
        """Add the gaps between the sources of bands ``a`` and ``b`` over the terms of column ``j`` at this level."""
        high, wide = LEAF_SOURCES * K**level, LEAF_TERMS * K**level
        if max(a, b) * high >= len(self.zero) or j * wide >= self.terms:
            return
        left, right = slice(a * high, (a + 1) * high), slice(b * high, (b + 1) * high)
        if (a, j) not in self.filled[level] and (b, j) not in self.filled[level]:
            terms = min(wide, self.terms - j * wide)
            total[left, right] += terms * _gap(self.zero[left, None], self.zero[None, right])
        elif level == 0:
            first, second = (self.leaves[x, j] if (x, j) in self.leaves else self._empty_leaf(x, j) for x in (a, b))
            total[left, right] += _gap(first[:, None], second[None]).sum(axis=2)
        else:
            for x in range(a * K, a * K + K):
                for y in range(max(x, b * K), b * K + K):
                    for z in range(j * K, j * K + K):
                        self._walk(total, level - 1, x, y, z)


def _compare(cells: pa.Table) -> pa.Table:
    """Gaps between the sources of one or two bands over one block of terms.  Rows without a term price absent terms."""
    absent = cells.filter(cells["term"].is_null()).sort_by("source_no")
    present = cells.filter(cells["term"].is_valid())
    numbers = absent["source_no"].to_numpy()
    term = present["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    # Common terms first: the counts then gather in few quadrants.
    rank = np.empty(term.max(initial=-1) + 1, np.int64)
    rank[np.argsort(-np.bincount(term, minlength=len(rank)), kind="stable")] = np.arange(len(rank))
    source = np.searchsorted(numbers, present["source_no"].to_numpy())
    tree = CountTree(absent["price"].to_numpy(), absent["terms"][0].as_py(), source, rank[term], present["price"].to_numpy())
    gaps = tree.gaps()
    first, second = np.triu_indices(len(numbers), 1)
    bands = absent["band"].to_numpy()
    if bands[0] != bands[-1]:  # pairs within a band are compared where it stands alone
        across = bands[first] != bands[second]
        first, second = first[across], second[across]
    lang = pa.array([absent["lang"][0].as_py()] * len(first), pa.string())
    return pa.table([lang, pa.array(numbers[first]), pa.array(numbers[second]), pa.array(gaps[first, second])], ["lang", "a", "b", "value"])


def _price(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in billionths, at least 1."""
    whole = F.greatest(total + 2 * terms, F.lit(1)).cast("decimal(20,0)")
    share = (n + 2).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.lit(1) + F.call_function("div", share, whole)


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare every source's words with those of each other source of its language, and of the whole language.

    Terms are runs of letters and non-ASCII characters, A-Z lower-cased; each language keeps those in at least
    ``least_docs`` of its documents.  Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: for part
    ``pair`` every other source with the divergence from it, summed over all kept terms, for part ``term`` the ``top``
    terms that the source has more of than its language.  A divergence is (p - q)^2 / (p + q) of the smoothed shares,
    in billionths.  Nulls in ``text``, ``lang`` and ``source`` count as empty, repeated rows as so many documents;
    sources without terms take part, other columns are ignored.
    """
    rows = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = rows.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    by_term = Window.partitionBy("lang", "term")
    kept = (
        counted.groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .withColumn("known", F.sum("docs").over(by_term) >= least_docs)
        .withColumn("lang_n", F.sum("n").over(by_term))
        .where("known")
    )
    kept = reliable_checkpoint(kept.select("lang", "source", "term", "n", "lang_n"))

    # One row for each source of a language, then one for each language.
    langs = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count(F.lit(1)).alias("terms"))
    in_order = Window.partitionBy("lang").orderBy("source")
    sources = (
        rows.select("lang", "source").distinct()
        .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .na.fill(0, ["total", "lang_total", "terms"])
        .withColumn("source_no", F.row_number().over(in_order) - 1)
        .withColumn("sources", F.count(F.lit(1)).over(Window.partitionBy("lang")))
    )
    sources = reliable_checkpoint(sources)
    priced = kept.join(sources, ["lang", "source"]).withColumn("price", _price(F.col("n"), F.col("total"), F.col("terms")))

    usual = _price(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    over = priced.withColumn("usual", usual).where("price > usual")
    gap = F.expr("(price - usual) * (price - usual) div (price + usual)")
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    terms = over.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), gap.alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)

    # Every source joins its own band with each other band.
    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") / BLOCK_TERMS)).cast("int")
    band = F.floor(F.col("source_no") / BAND_SOURCES).cast("int")
    bands = F.sequence(F.lit(0), F.floor((F.col("sources") - 1) / BAND_SOURCES).cast("int"))
    block = F.pmod(F.xxhash64("term"), blocks).cast("int")
    widths = priced.select("lang", "term", block.alias("block")).distinct().groupBy("lang", "block").agg(F.count(F.lit(1)).alias("width"))
    absent = (
        sources.withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .join(widths, ["lang", "block"], "left")
        .select("lang", "block", "source_no", "sources", F.lit(None).cast("string").alias("term"), _price(F.lit(0), F.col("total"), F.col("terms")).alias("price"), F.coalesce("width", F.lit(0)).alias("terms"))
    )
    present = priced.select("lang", block.alias("block"), "source_no", "sources", "term", "price", "terms")
    cells = (
        present.unionByName(absent)
        .withColumn("band", band)
        .withColumn("other", F.explode(bands))
        .select("*", F.least("band", "other").alias("band_a"), F.greatest("band", "other").alias("band_b"))
        .drop("other", "sources")
    )
    gaps = (
        cells.groupBy("lang", "block", "band_a", "band_b").applyInArrow(_compare, "lang string, a int, b int, value long")
        .groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
        .select("lang", "value", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair"))
    )
    named = sources.select("lang", F.col("source_no").alias("number"), F.col("source").alias("name"))
    pairs = (
        gaps.select("lang", "value", "pair.a", "pair.b")
        .join(named.select("lang", F.col("number").alias("a"), F.col("name").alias("source")), ["lang", "a"])
        .join(named.select("lang", F.col("number").alias("b"), F.col("name").alias("item")), ["lang", "b"])
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    )
    return pairs.withColumn("rank", F.row_number().over(best)).unionByName(terms)
