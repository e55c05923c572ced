"""Toxicity scores from a counterfactual-regularised classifier.

A logistic regression over the words of a text and their beginnings.  During training each mention of a group of people is
swapped for other groups and for neutral words, and changes of the score are penalised: a text must not
count as toxic for whom it mentions.  The words for people have no beginnings of their own, which would
escape the penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text_arrays import NOT_ALPHANUMERIC, Texts, lists_of, runs_of_texts

#: Words that name people neutrally or by group, in English, German, French and Spanish; any may stand for any other.
PEOPLE = (
    "people", "persons", "women", "men", "muslims", "christians", "jews", "hindus", "buddhists", "atheists",
    "blacks", "whites", "asians", "latinos", "africans", "europeans", "gays", "lesbians", "immigrants", "refugees",
    "muslim", "christian", "jewish", "hindu", "black", "white", "asian", "latino", "gay", "lesbian", "transgender",
    "disabled", "immigrant", "refugee",
    "leute", "menschen", "personen", "frauen", "männer", "muslime", "muslimen", "christen", "juden", "buddhisten", "atheisten",
    "schwarze", "schwarzen", "weiße", "weißen", "asiaten", "afrikaner", "europäer", "schwule", "schwulen", "lesben",
    "einwanderer", "migranten", "flüchtlinge", "muslimisch", "christlich", "jüdisch", "behinderte", "behinderten",
    "gens", "personnes", "femmes", "hommes", "musulmans", "musulmane", "musulmanes", "chrétiens", "juifs", "juives", "hindous",
    "bouddhistes", "athées", "noirs", "noires", "blancs", "blanches", "asiatiques", "africains", "européens", "lesbiennes",
    "immigrés", "migrants", "réfugiés", "musulman", "chrétien", "juif", "juive", "handicapés",
    "gente", "personas", "mujeres", "hombres", "cristianos", "judíos", "judías", "hindúes", "budistas", "ateos",
    "negros", "negras", "blancos", "blancas", "asiáticos", "africanos", "europeos", "gais", "lesbianas",
    "inmigrantes", "refugiados", "musulmán", "cristiano", "judío", "judía", "discapacitados",
)


#: Bytes of the word beginnings that count besides whole words: insults are inflected.
STEMS = (4, 5, 6)


def word_hashes(words: list[str]) -> np.ndarray:
    if not words:
        return np.zeros(0, np.uint64)
    return np.concatenate([t.word_hashes(NOT_ALPHANUMERIC)[0] for _, t in runs_of_texts(pa.array(words), lower=True)])


def features(texts: Texts, people: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and of the beginnings of longer ones not in ``people``, each with the index of its text."""
    start, end, counts = texts.pieces(NOT_ALPHANUMERIC)
    owner = np.repeat(np.arange(len(texts)), counts)
    hashes, owners = [texts.hashes.of(start, end)], [owner]
    other = ~np.isin(hashes[0], people)
    for n in STEMS:
        longer = other & (end - start > n)
        # Inverted, so that a beginning differs from the same letters as a whole word.
        hashes.append(~texts.hashes.of(start[longer], start[longer] + n))
        owners.append(owner[longer])
    return np.concatenate(hashes), np.concatenate(owners)


def feature_sets(texts: Texts, people: np.ndarray) -> list[np.ndarray]:
    hashes, owner = features(texts, people)
    order = np.argsort(owner, kind="stable")
    return [np.unique(f) for f in np.split(hashes[order], np.cumsum(np.bincount(owner, minlength=len(texts)))[:-1])]


@dataclass
class ToxicityModel:
    """Sorted hashes of words and beginnings with their weights; the logistic function of a text's sum is its score.

    ``people`` has the hashes of the words whose beginnings don't count.
    """

    words: np.ndarray
    weights: np.ndarray
    intercept: float
    people: np.ndarray

    def scores(self, texts: Texts) -> np.ndarray:
        hashes, owner = features(texts, self.people)
        sums = np.full(len(texts), self.intercept)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            hit = np.flatnonzero(self.words[at] == hashes)
            present = np.unique(owner[hit] * len(self.words) + at[hit])
            sums += np.bincount(present // len(self.words), self.weights[present % len(self.words)], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(sums, -700, 700)))


def fit_toxicity(
    texts: list[np.ndarray],
    toxic: np.ndarray,
    importance: np.ndarray,
    people: np.ndarray,
    fairness: float = 10.0,
    strength: float = 0.3,
    steps: int = 400,
) -> ToxicityModel:
    """Fit to sets of word hashes; ``fairness`` weighs the penalty on changes by swapped ``people`` words."""
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    hashes = np.concatenate(texts) if texts else np.zeros(0, np.uint64)
    words, columns = np.unique(hashes, return_inverse=True)
    # Only words that toxic and other texts use at clearly different rates can tell them apart.
    n, n_toxic = len(toxic), int(toxic.sum())
    if not 0 < n_toxic < n:
        return ToxicityModel(words[:0], np.zeros(0), -30.0 if n_toxic == 0 else 30.0, people)
    seen, seen_toxic = np.bincount(columns), np.bincount(columns, toxic[rows])
    expected = seen * n_toxic / n
    deviation = (seen_toxic - expected) / np.sqrt(np.maximum(expected * (1 - n_toxic / n) * (1 - seen / (n + 1)), 1e-9))
    # A word by chance exceeds this less than once in the whole vocabulary.
    limit = np.sqrt(2 * np.log(len(words) + 1)) + 0.5
    chosen = ((np.abs(deviation) > limit) & (seen_toxic >= 3)) | np.isin(words, people)
    place = np.cumsum(chosen) - 1
    used = chosen[columns]
    rows, columns, words = rows[used], place[columns[used]], words[chosen]

    group = np.flatnonzero(np.isin(words, people))
    mentions = np.bincount(columns, importance[rows], minlength=len(words))[group]
    weights, intercept = np.zeros(len(words)), 0.0
    step, step0 = np.zeros(len(words)), 0.0
    # Bounds of the curvature in each direction, for which accelerated descent is stable.
    load = 0.25 * importance * (np.bincount(rows, minlength=n) + 1)
    curve, curve0 = np.bincount(columns, load[rows], minlength=len(words)) + strength, load.sum()
    curve[group] += 2 * fairness * mentions
    for i in range(steps):
        push = 1 - 3 / (i + 3)
        ahead, ahead0 = weights + push * step, intercept + push * step0
        p = 1 / (1 + np.exp(-np.clip(ahead0 + np.bincount(rows, ahead[columns], minlength=n), -700, 700)))
        error = importance * (p - toxic)
        gradient = np.bincount(columns, error[rows], minlength=len(words)) + strength * ahead
        if len(group):
            # Swapping a mention for each other word of the group or for a neutral word of weight 0.
            mean = ahead[group].sum() / (len(group) + 1)
            gradient[group] += 2 * fairness * mentions * (ahead[group] - mean)
        moved, moved0 = ahead - gradient / curve, ahead0 - error.sum() / curve0
        step, step0, weights, intercept = moved - weights, moved0 - intercept, moved, moved0
    return ToxicityModel(words, weights, float(intercept), people)


def train_toxicity(docs: DataFrame, labels: DataFrame, texts_per_class: int = 6000, people: tuple[str, ...] = PEOPLE) -> ToxicityModel:
    """Learn from the whole texts of about ``texts_per_class`` documents with each value of ``labels.toxic``.

    The documents are drawn by the hash of ``doc_id`` and weighed so that their shares stay those of all
    labels.  Null labels and labels without a document don't count; without both values every score is 0
    or 1, like the labels there are.
    """
    named = word_hashes(list(people))
    labels = labels.where("toxic IN (0, 1)").select("doc_id", "toxic")
    shares = {toxic: min(1.0, texts_per_class / n) for toxic, n in labels.groupBy("toxic").count().collect()}
    if not shares:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -30.0, named)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
    # At most about 2 * texts_per_class rows are left, so they fit into every task.
    drawn = F.broadcast(labels.where(draw < share[F.col("toxic")]))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            sets = [s for _, t in runs_of_texts(rows["text"], lower=True) for s in feature_sets(t, named)]
            yield pa.RecordBatch.from_arrays([rows["toxic"].cast(pa.int32()), lists_of(sets)], ["toxic", "words"])

    sample = docs.select("doc_id", "text").join(drawn, "doc_id").select(F.col("toxic").cast("int").alias("toxic"), "text")
    table = sample.mapInArrow(words, "toxic int, words array<long>").toArrow()
    toxic = table["toxic"].to_numpy().astype(float)
    column = table["words"].combine_chunks()
    sets = np.split(column.flatten().to_numpy().view(np.uint64), np.cumsum(column.value_lengths().to_numpy())[:-1]) if len(table) else []
    importance = np.array([1 / shares[int(t)] for t in toxic])
    return fit_toxicity(sets, toxic, importance, named)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole ``text``; null and empty texts have the score of no words, and repeated rows are scored one by one."""

    def batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            scores = [model.scores(texts) for _, texts in runs_of_texts(rows["text"], lower=True)]
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(np.concatenate([np.zeros(0), *scores]))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(batch, docs.select("doc_id").schema.add("score", "double"))
