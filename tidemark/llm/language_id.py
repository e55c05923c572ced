"""Language identification with interpolated Kneser-Ney character models.

Every language has a model of runs of four letters, kept in sorted arrays of hashes.  A text gets the
language whose model needs the fewest nats per letter.  Held-back training texts show how many nats texts
of a language usually take; a text that takes far more is rejected.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text_arrays import Texts, mix, runs_of_texts

ORDER = 4
DISCOUNT = 0.75
#: Standard deviations beyond a language's usual nats per letter at which a text is rejected.
TOLERANCE = 8.0
#: Least standard deviation of the mean between texts, for languages with few or uniform texts.
LEAST_SPREAD = 0.08
UNKNOWN = "und"
#: Bytes of text that a task scores at once; scoring takes some hundred times as much memory.
SCORED_BYTES = 1 << 18


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter; 0 if it is no letter."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(0x110000)], np.uint32)


def letter_runs(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all texts, one 0 between words and ``ORDER`` - 1 before each text; and the texts' offsets."""
    data = np.append(texts.data, np.zeros(3, np.uint8)).astype(np.uint32)
    start = np.flatnonzero((texts.data & 0xC0) != 0x80)
    a, b, c, d = (data[start + k] for k in range(4))
    code = np.select(
        [a < 0x80, a < 0xE0, a < 0xF0],
        [a, (a & 31) << 6 | b & 63, (a & 15) << 12 | (b & 63) << 6 | c & 63],
        (a & 7) << 18 | (b & 63) << 12 | (c & 63) << 6 | d & 63,
    )
    symbols = _letters()[np.minimum(code, 0x10FFFF)]
    offsets = np.searchsorted(start, texts.offsets)
    kept = symbols != 0
    kept[1:] |= symbols[:-1] != 0
    first = offsets[:-1][offsets[:-1] < len(symbols)]
    kept[first] = symbols[first] != 0  # whatever text comes before
    offsets = np.concatenate(([0], np.cumsum(kept)))[offsets]
    pad = ORDER - 1
    return np.insert(symbols[kept], np.repeat(offsets[:-1], pad), 0), offsets + pad * np.arange(len(offsets))


def grams(symbols: np.ndarray) -> list[np.ndarray]:
    """Hashes of the 1 to ``ORDER`` symbols that end at each position from ``ORDER`` - 1 on."""
    last = symbols[ORDER - 1 :].astype(np.uint64)
    out = [mix(last + np.uint64(1))]
    for k in range(1, ORDER):
        out.append(mix(out[-1] * np.uint64(0x9E3779B97F4A7C15) + symbols[ORDER - 1 - k : len(symbols) - k].astype(np.uint64)))
    return out


def contexts(symbols: np.ndarray) -> list[np.ndarray]:
    """Hashes of the 0 to ``ORDER`` - 1 symbols before each position from ``ORDER`` - 1 on."""
    before = grams(np.concatenate(([0], symbols[:-1])).astype(np.uint32))
    return [np.zeros(len(before[0]), np.uint64), *before[: ORDER - 1]]


def distinct_runs(pieces: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``ORDER`` symbols in all pieces, one per row, and how often each occurs.

    Runs that end in two zeros lie between texts and don't count.
    """
    runs, counts = [np.zeros((0, ORDER), np.uint32)], [np.zeros(0, np.int64)]
    for symbols in pieces:
        _, first, n = np.unique(grams(symbols)[-1], return_index=True, return_counts=True)
        rows = symbols[first[:, None] + np.arange(ORDER)]
        real = rows[:, -2:].any(axis=1)
        runs.append(rows[real])
        counts.append(n[real])
    rows = np.concatenate(runs)
    _, first, which = np.unique(run_hashes(rows)[0][-1], return_index=True, return_inverse=True)
    return rows[first], np.bincount(which, np.concatenate(counts), len(first))


def run_hashes(runs: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """:func:`grams` and :func:`contexts` of the last symbol of each run."""
    symbols = runs.ravel() if len(runs) else np.zeros(ORDER, np.uint32)
    return [g[::ORDER][: len(runs)] for g in grams(symbols)], [c[::ORDER][: len(runs)] for c in contexts(symbols)]


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class CharacterModel:
    """Per order: sorted gram hashes with their discounted share, and context hashes with the weight left for lower orders."""

    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    usual: float = 0.0
    spread: float = 0.0
    letter_spread: float = 0.0

    @classmethod
    def fit(cls, runs: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """From the result of :func:`distinct_runs`."""
        by_order, before = run_hashes(runs)
        model = cls([], [])
        for k in range(ORDER):
            if k == ORDER - 1:
                keys, first = np.unique(by_order[k], return_index=True)
                seen = counts[first]
            else:  # in how many different surroundings to the left a shorter run occurs
                _, longer = np.unique(by_order[k + 1], return_index=True)
                keys, first, seen = np.unique(by_order[k][longer], return_index=True, return_counts=True)
                first = longer[first]
            names, which = np.unique(before[k][first], return_inverse=True)
            total = np.bincount(which, seen)
            model.grams.append((keys, np.maximum(seen - DISCOUNT, 0) / total[which]))
            model.contexts.append((names, DISCOUNT * np.bincount(which) / total))
        return model

    def log_likelihood(self, by_order: list[np.ndarray], before: list[np.ndarray]) -> np.ndarray:
        """Interpolated from the shortest run up; letters never seen share what the shortest one leaves."""
        p = np.full(len(by_order[0]), 1e-4)
        for (keys, share), (names, rest), gram, context in zip(self.grams, self.contexts, by_order, before):
            at, known = _find(names, context)
            p = np.where(known, rest[at], 1.0) * p
            at, seen = _find(keys, gram)
            p += np.where(seen, share[at], 0.0)
        return np.log(p)


class LanguageModels:
    """The models of all languages, with one table of the runs of letters that any of them knows."""

    def __init__(self, models: dict[str, CharacterModel], runs: dict[str, np.ndarray]):
        """``runs`` has each language's distinct runs of ``ORDER`` symbols, one per row."""
        self.names = sorted(models)
        self.models = [models[n] for n in self.names]
        by_order, before = run_hashes(np.concatenate([np.zeros((0, ORDER), np.uint32), *(runs[n] for n in self.names)]))
        self.keys, first = np.unique(by_order[-1], return_index=True)
        by_order, before = [g[first] for g in by_order], [c[first] for c in before]
        self.table = np.array([m.log_likelihood(by_order, before) for m in self.models], np.float32)

    def nats(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Per language and text the mean nats per symbol, and the number of symbols of each text."""
        symbols, offsets = letter_runs(texts)
        by_order = grams(symbols)
        at, known = _find(self.keys, by_order[-1])
        other = np.flatnonzero(~known)
        rare, first, which = np.unique(by_order[-1][other], return_index=True, return_inverse=True)
        rows = other[first]
        before = [c[rows] for c in contexts(symbols)] if len(rare) else []
        # Position i of the grams belongs to symbol i + ORDER - 1, so a text's first padding falls away.
        count = np.diff(offsets) - (ORDER - 1)
        sums = np.empty((len(self.models), len(texts)))
        for row, model in enumerate(self.models):
            logs = self.table[row][at]
            if len(rare):
                logs[other] = model.log_likelihood([g[rows] for g in by_order], before)[which]
            total = np.concatenate(([0.0], np.cumsum(logs, dtype=np.float64)))
            sums[row] = total[offsets[:-1] + count] - total[offsets[:-1]]
        has_letter = np.add.reduceat(np.append(symbols, 0) != 0, offsets[:-1]) > 0 if len(texts) else np.zeros(0, bool)
        return -sums / np.maximum(count, 1), np.where(has_letter, count, 0)


def train_language_models(labelled: DataFrame, texts_per_language: int = 600) -> LanguageModels:
    """Fit models to ``text`` and ``lang`` of ``labelled``; rows with a null or an empty text don't count.

    About ``texts_per_language`` different whole texts of each language are drawn by their hash (all, where
    there are fewer); Spark trains one language per task.  The bound keeps every model small.  Copies of a
    text count once: a common one would make its own few nats the usual ones, and other texts be rejected.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL AND text != ''").select("lang", "text")
    sizes = rows.select("lang", F.xxhash64("text").alias("text")).distinct().groupBy("lang").count().collect()
    if not sizes:
        return LanguageModels({}, {})
    shares = F.create_map(*[F.lit(x) for lang, n in sizes for x in (lang, texts_per_language / n)])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        texts = [t for t in sorted(group["text"])]
        held = texts[::5] if len(texts) >= 10 else []
        own = [t for i, t in enumerate(texts) if not held or i % 5]
        # The 0 at the end closes the last word.
        runs, counts = distinct_runs(np.append(letter_runs(t)[0], np.uint32(0)) for _, t in runs_of_texts(pa.array(own), size=SCORED_BYTES))
        model = CharacterModel.fit(runs, counts)
        means, variances, lengths = [], [], []
        for _, text in runs_of_texts(pa.array(held or own), size=SCORED_BYTES):
            symbols, offsets = letter_runs(text)
            logs = -model.log_likelihood(grams(symbols), contexts(symbols))
            for a, b in zip(offsets[:-1], offsets[1:] - (ORDER - 1)):
                if b - a >= 50:
                    means.append(logs[a:b].mean())
                    variances.append(logs[a:b].var())
                    lengths.append(b - a)
        usual = float(np.median(means)) if means else 4.0
        spread = float(np.median(np.abs(np.array(means) - usual))) * 1.5 if means else 1.0
        letter = float(np.sqrt(np.median(variances))) if variances else 2.0
        model.usual, model.spread, model.letter_spread = usual, spread, letter
        return pd.DataFrame({"lang": group["lang"].iloc[:1], "model": [pickle.dumps(model)], "runs": [runs.tobytes()]})

    drawn = rows.where(draw < shares[F.col("lang")]).distinct()
    fitted = drawn.groupBy("lang").applyInPandas(fit, "lang string, model binary, runs binary").collect()
    return LanguageModels({r["lang"]: pickle.loads(r["model"]) for r in fitted}, {r["lang"]: np.frombuffer(r["runs"], np.uint32).reshape(-1, ORDER) for r in fitted})


def _in_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Very long texts cut up, so that scoring one takes no more memory than many short ones; and the row of each piece."""
    if (pc.max(pc.binary_length(texts)).as_py() or 0) <= SCORED_BYTES:
        return texts, np.arange(len(texts))
    pieces = [[t[i : i + SCORED_BYTES // 4] for i in range(0, len(t), SCORED_BYTES // 4)] if t else [t] for t in texts.to_pylist()]
    return pa.array([p for own in pieces for p in own], texts.type), np.repeat(np.arange(len(texts)), [len(own) for own in pieces])


def identify_languages(docs: DataFrame, models: LanguageModels, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` of ``docs`` with ``lang_pred``, ``score`` and ``accepted``, from each whole ``text``.

    ``score`` is the probability of the language among all, from 0 to 1.  A text that is null or has no
    letter gets ``und``, 0 and is not accepted; so does every text where no language was learned.  In a
    tie the first name wins.  ``keep`` may not hold a column named like the results.
    """
    names = np.array([*models.names, UNKNOWN], object)
    # A text that is kept goes through the task once.
    text = "text" if "text" in keep else "__text"

    def batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            column, owner = _in_pieces(rows[text])
            nats, count = np.zeros((len(models.names), rows.num_rows)), np.zeros(rows.num_rows)
            for at, texts in runs_of_texts(column, size=SCORED_BYTES) if models.names else ():
                part, letters = models.nats(texts)
                own = owner[at : at + len(texts)]
                np.add.at(count, own, letters)
                np.add.at(nats.T, own, (part * letters).T)
            best, score, accepted = np.full(rows.num_rows, len(models.names)), np.zeros(rows.num_rows), np.zeros(rows.num_rows, bool)
            if rows.num_rows and models.names:
                nats /= np.maximum(count, 1)
                first = nats.argmin(axis=0)
                least = nats[first, np.arange(rows.num_rows)]
                odds = np.exp(np.maximum((least - nats) * count, -700)).sum(axis=0)
                usual, spread, letter = (np.array([getattr(m, f) for m in models.models])[first] for f in ("usual", "spread", "letter_spread"))
                limit = usual + TOLERANCE * np.sqrt(np.maximum(spread, LEAST_SPREAD) ** 2 + letter**2 / np.maximum(count, 1))
                best, score, accepted = np.where(count > 0, first, best), np.where(count > 0, 1 / odds, 0.0), (count > 0) & (least <= limit)
            results = [pa.array(names[best], pa.string()), pa.array(score), pa.array(accepted)]
            yield pa.RecordBatch.from_arrays([*(rows[c] for c in keep), *results], [*keep, "lang_pred", "score", "accepted"])

    schema = docs.select(*keep).schema
    for name, kind in (("lang_pred", "string"), ("score", "double"), ("accepted", "boolean")):
        schema = schema.add(name, kind)
    sent = docs.select(*keep) if text in keep else docs.select(*keep, F.col("text").alias(text))
    return sent.mapInArrow(batch, schema)
