"""Divergence of sources against plain sums over all cells."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import source_divergence as module
from tidemark.llm.source_divergence import CountTree, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, least, top):
    """``rows`` of (text, lang, source)."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang, found in docs.items():
        kept = {t for t, n in found.items() if n >= least}
        sources = sorted(s for l, s in counts if l == lang)
        price = {}
        groups = {s: counts[lang, s] for s in sources} | {None: sum((counts[lang, s] for s in sources), Counter())}
        for s, c in groups.items():
            total = sum(c[t] for t in kept)
            price[s] = {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}
        gap = lambda p, q: (p - q) ** 2 // (p + q)
        for s in sources:
            pairs = [(-sum(gap(price[s][t], price[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-gap(price[s][t], price[None][t]), t.encode()) for t in kept if groups[s][t] and price[s][t] > price[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def test_all_sources(rows, docs, no_docs):
    got = source_divergence(docs).collect()
    assert {tuple(r) for r in got} == expected([r[1:4] for r in rows], 10, 10) and len(got) == len({tuple(r) for r in got})
    assert source_divergence(no_docs).count() == 0


def test_many_sources_in_several_bands_and_blocks(spark, monkeypatch):
    """Small blocks and bands, so that terms and sources are spread over several of them."""
    monkeypatch.setattr(module, "BLOCK_TERMS", 7)
    monkeypatch.setattr(module, "BAND_SOURCES", 4)
    rng = random.Random(5)
    words = ["".join(rng.choice("abcÄß") for _ in range(3)) for _ in range(60)]
    rows = [(" ".join(rng.choices(words, range(60), k=rng.randint(0, 15))), rng.choice(["x", "y", None]), f"s{rng.randint(0, 13)}") for _ in range(300)]
    rows += [("9 _ 7", "empty", "a"), (None, "empty", "b"), ("once", "empty", None)]
    got = source_divergence(spark.createDataFrame(rows, "text string, lang string, source string"), 3, 4).collect()
    assert {tuple(r) for r in got} == expected(rows, 3, 4)


def test_counting_a_larger_batch_takes_no_more_memory():
    rng = np.random.default_rng(3)
    words = np.array(["".join(w) for w in rng.choice(list("abcdefgh"), (20_000, 6))])
    texts = [" ".join(rng.choice(words, 300)) for _ in range(6000)]
    peaks = []
    for n in (1000, 1500, 6000):  # the first also fills what later ones share
        batch = pa.record_batch([["x"] * n, [f"s{i % 7}" for i in range(n)], texts[:n]], ["lang", "source", "text"])
        tracemalloc.start()
        total = sum(sum(r["n"].to_pylist()) for r in module._count_terms(iter([batch])))
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert total == 300 * n
    assert peaks[2] < 1.5 * peaks[1]


@pytest.mark.parametrize("sources,terms,share", [(1, 1, 1), (5, 300, 0.5), (23, 3000, 0.01), (70, 1500, 0.2), (6, 9000, 0)])
def test_tree_equals_whole_matrix(sources, terms, share):
    rng = np.random.default_rng(sources)
    zero = rng.integers(1, 50, sources)
    prices = np.repeat(zero[:, None], terms, axis=1)
    source, term = np.nonzero(rng.random((sources, terms)) < share)
    price = rng.integers(50, 10**9, len(source))
    prices[source, term] = price
    gaps = ((prices[:, None] - prices[None]) ** 2 // (prices[:, None] + prices[None])).sum(axis=2) if sources < 30 else np.array(
        [[((p - q) ** 2 // (p + q)).sum() for q in prices] for p in prices]
    )
    assert (CountTree(zero, terms, source, term, price).gaps() == np.triu(gaps, 1)).all()
