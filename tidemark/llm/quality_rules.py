"""Quality rules whose cutoffs are certified to reject few good documents.

Each rule drops a document whose measure exceeds a cutoff.  All rules of a stratum are tightened together,
and labelled documents give the strictest cutoff for which an exact binomial test shows that at most a set
share of good documents is rejected.  Cutoffs are tested from lenient to strict and the first failure ends
the search, so the tests of one stratum need no correction; the number of strata is corrected for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text_arrays import WHITE_SPACE, joined, mix, runs_of_texts

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_NEW_LINE = np.arange(256) == ord("\n")
_UPPER = (np.arange(256) >= ord("A")) & (np.arange(256) <= ord("Z"))
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper")

#: Shares that a document may be dropped for: a numerator and a denominator among the measures, and how much
#: the share counts against one cutoff for all.  Prose has few symbols and capitals, so these count five times.
RULES = {
    "symbols": ("n_symbols", "word_chars", 5),
    "repeated_lines": ("n_dup_lines", "n_lines", 1),
    "repeated_words": ("n_repeat_words", "n_words", 1),
    "capitals": ("n_upper", "word_chars", 5),
}
#: Cutoffs are tried in steps of this share.
STEPS = 100


def measure_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``stratum`` and the measures of each whole text (null: as empty).

    Words are runs of anything but ASCII white space.  ``n_dup_lines`` counts lines with a word that equal
    an earlier line, ``n_repeat_words`` the words in windows of 8 words that the text has at least twice.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = ", ".join(f"{m} long" for m in MEASURES)

    def batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            parts = [_measures(texts) for _, texts in runs_of_texts(rows["text"])]
            columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(MEASURES)
            yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["stratum"], *map(pa.array, columns)], ["doc_id", "stratum", *MEASURES])

    return docs.select("doc_id", "stratum", "text").mapInArrow(batch, f"doc_id {kind}, stratum string, {fields}")


def _measures(texts) -> list[np.ndarray]:
    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[texts.offsets])

    data = texts.data
    start, end, n_words = texts.pieces(WHITE_SPACE)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), n_words)

    line_start, line_end, lines = texts.pieces(_NEW_LINE)
    line_owner = np.repeat(np.arange(len(texts), dtype=np.uint64), lines)
    worded = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
    keys = mix(texts.hashes.of(line_start, line_end) ^ mix(line_owner))[worded]
    _, firsts = np.unique(keys, return_index=True)
    n_lines = np.bincount(line_owner[worded].astype(np.int64), minlength=len(texts))
    distinct = np.bincount(line_owner[worded][firsts].astype(np.int64), minlength=len(texts))

    windows = joined(texts.hashes.of(start, end), WINDOW)
    whole = np.flatnonzero(owner[: len(windows)] == owner[WINDOW - 1 :][: len(windows)]) if len(windows) else np.zeros(0, int)
    _, which, times = np.unique(mix(windows[whole] ^ mix(owner[whole])), return_inverse=True, return_counts=True)
    repeated = whole[times[which] > 1]
    cover = np.bincount(repeated, minlength=len(start) + WINDOW) - np.bincount(repeated + WINDOW, minlength=len(start) + WINDOW)
    covered = np.cumsum(cover)[: len(start)] > 0
    n_repeat = np.bincount(owner[covered].astype(np.int64), minlength=len(texts))

    characters = (data & 0xC0) != 0x80
    return [n_words, per_text(characters & ~WHITE_SPACE[data]), per_text(_SYMBOL[data]), n_lines - distinct, n_repeat, n_lines, per_text(_UPPER[data])]


def at_most(rejected: int, good: int, share: float, risk: float) -> bool:
    """Exact binomial test: were the true rejection rate above ``share``, so few rejections have a chance of at most ``risk``."""
    if good == 0:
        return False
    k = np.arange(rejected + 1)
    odds = math.log(share) - math.log1p(-share)
    steps = np.log((good - k[:-1]) / (k[:-1] + 1)) + odds
    logs = good * math.log1p(-share) + np.concatenate(([0.0], np.cumsum(steps)))
    return float(np.exp(logs).sum()) <= risk


def certified_cutoffs(measured: DataFrame, labels: DataFrame, share: float = 0.02, risk: float = 0.05) -> dict[str | None, int]:
    """Per stratum the cutoff in steps for all rules, where one can be certified.

    All labelled documents that the base rule keeps count: Spark tallies them by steps, so the driver gets
    at most ``STEPS`` + 1 numbers for each stratum.  All rules together reject at most ``share`` of these good
    documents, with probability 1 - ``risk`` for all strata at once.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    tally = (
        measured.where(~_base_failed())
        .join(good, "doc_id", "left_semi")
        .groupBy("stratum", F.greatest(*map(_step, RULES)).alias("step"))
        .count()
        .collect()
    )
    counts: dict[str | None, np.ndarray] = {}
    for stratum, step, n in tally:
        counts.setdefault(stratum, np.zeros(STEPS + 1, np.int64))[step] = n
    cutoffs = {}
    for stratum, by_step in counts.items():
        above = by_step.sum() - np.cumsum(by_step)
        for cutoff in range(STEPS - 1, -1, -1):
            if not at_most(int(above[cutoff]), int(by_step.sum()), share, risk / len(counts)):
                break
            cutoffs[stratum] = cutoff
    return cutoffs


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _step(rule: str) -> Column:
    over, under, weight = RULES[rule]
    return F.least(F.lit(STEPS), F.coalesce(F.floor(F.try_divide(F.col(over) * (STEPS * weight), F.col(under))), F.lit(0))).cast("int")


def judge_quality(measured: DataFrame, cutoffs: dict[str | None, int]) -> DataFrame:
    """Add ``base_failed``, ``broken_rules`` and ``kept`` to measured documents.

    The base rule drops documents under 20 words or with over 30 % of their words in repeated windows.
    A stratum without a certified cutoff, the null one included, is held to the base rule alone.
    """
    broken = [
        F.when(F.col("stratum").eqNullSafe(F.lit(stratum)) & (_step(rule) > cutoff), F.lit(rule))
        for stratum, cutoff in sorted(cutoffs.items(), key=str)
        for rule in sorted(RULES)
    ]
    rules = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
    judged = measured.withColumn("base_failed", _base_failed()).withColumn("broken_rules", rules)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
