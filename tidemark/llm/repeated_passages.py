"""Removal of passages of words that occur earlier, by suffix trees split at prefixes.

A passage occurs twice where two suffixes of the corpus meet in a node of its suffix tree that lies as deep
as the passage is long.  The tree of a whole corpus fits nowhere, so it is built in parts:

1. **Which suffixes can meet.**  Of every 20 words one run of six is chosen by its content, so equal passages
   choose equal runs.  Only suffixes whose run occurs again can meet another one.  Neighbouring suffixes that
   chose the same run form a stretch; of equal stretches the earliest stands for all.
2. **Parts by prefix.**  The suffixes left are split by their first words into ranges of one size.  A range
   begins and ends at prefixes as long as it takes to keep it small, and each range is one subtree.
3. **Subtrees.**  A subtree is swept in the order of its suffixes.  Each suffix leaves the path of the one before
   it at the node of their common prefix; where that node is deep enough, the later suffix is a repetition.

What a batch of documents can decide by itself is decided before anything is shuffled, so that a passage that
a large part of the corpus shares takes a few rows for each batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text_arrays import WHITE_SPACE, StringHashes, Texts, joined, lists_of, mix, runs_of_texts
from tidemark.operators.history import reliable_checkpoint

#: Words of the shortest passage that is removed.
LENGTH = 20
#: Words of the run that stands for a passage.
RUN = 6
#: A suffix is compared by its first 20 words, taken in steps of five.
STEP = 5
STEPS = [f"step{i}" for i in range(LENGTH // STEP)]

_ASKED, _REPEATED, _OPEN = 0, 1, 2
_PLACE = np.uint64((1 << 28) - 1)


def _stretches(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Suffixes that chose the same run: text, first suffix in it, their number, hash of the run, hash of all their words."""
    none = np.zeros(0, np.int64)
    if len(words) < LENGTH:
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    runs = joined(words, RUN)
    # The lowest run among those within 20 words, the first of equal ones, by windows of doubling width.
    lowest, width = runs & ~_PLACE | np.arange(len(runs), dtype=np.uint64) & _PLACE, 1
    while width < LENGTH - RUN + 1:
        step = min(width, LENGTH - RUN + 1 - width)
        lowest, width = np.minimum(lowest[:-step], lowest[step:]), width + step
    owner = np.repeat(np.arange(len(counts)), counts)
    inside = np.flatnonzero(owner[: len(lowest)] == owner[LENGTH - 1 :])
    if not len(inside):
        return _stretches(words[:0], counts)
    chosen = lowest[inside]
    begins = np.flatnonzero((np.diff(chosen, prepend=~chosen[:1]) != 0) | (np.diff(inside, prepend=-2) != 1))
    first, last = inside[begins], np.append(inside[begins[1:] - 1], inside[-1])
    place = first + ((chosen[begins] & _PLACE).astype(np.int64) - first) % (1 << 28)
    text = owner[first]
    start = np.cumsum(counts) - counts
    return text, first - start[text], last - first + 1, runs[place], StringHashes(words).of(first, last + LENGTH)


def _changes(*keys: np.ndarray) -> np.ndarray:
    """Where any of the sorted ``keys`` differs from the row before."""
    out = np.zeros(len(keys[0]), bool)
    out[:1] = True
    for key in keys:
        out[1:] |= key[1:] != key[:-1]
    return out


def _numbers(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def _sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of every text.  Copies within the batch are answered at once, and so are all but two stretches of a run."""
    for rows in batches:
        docs, twins = _numbers(rows["doc"]), _numbers(rows["twin"])
        found = []
        for row, texts in runs_of_texts(rows["text"]):
            text, *rest = _stretches(*texts.word_hashes())
            found.append((docs[text + row], twins[text + row], *rest))
        if not found:
            continue
        doc, twin, first, number, run, stretch = map(np.concatenate, zip(*found))
        order = np.lexsort((first, twin, doc, stretch, run))
        doc, twin, first, number, run, stretch = (a[order] for a in (doc, twin, first, number, run, stretch))
        again = ~_changes(doc, twin, first)  # the same place of a repeated row
        new_run, new_stretch = _changes(run), _changes(run, stretch)
        nth = np.cumsum(new_stretch)
        nth = nth - nth[np.maximum.accumulate(np.where(new_run, np.arange(len(run)), 0))] if len(run) else nth
        state = np.where(new_stretch, np.where(nth > 1, _OPEN, _ASKED), _REPEATED)
        # Answered rows need no partner, so they travel under names of their own.
        own = mix(doc.view(np.uint64) ^ mix(first.view(np.uint64)))
        run = np.where(state == _ASKED, run, own)
        keep = ~again | new_stretch
        arrays = (doc, twin, first.astype(np.int32), number.astype(np.int32), run.view(np.int64), stretch.view(np.int64), state.astype(np.int8))
        yield pa.RecordBatch.from_arrays([pa.array(a[keep]) for a in arrays], ["doc", "twin", "first", "number", "run", "stretch", "state"])


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every suffix of the listed stretches with its first words.  Of equal ones in the batch only the earliest is open."""
    for rows in batches:
        docs, twins = _numbers(rows["doc"]), _numbers(rows["twin"])
        found = []
        for row, texts in runs_of_texts(rows["text"]):
            words, counts = texts.word_hashes()
            spans = rows["spans"].slice(row, len(texts))
            text = np.repeat(np.arange(len(texts)), _numbers(spans.value_lengths()))
            first, number = (_numbers(a).astype(np.int64) for a in spans.flatten().flatten())
            within = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
            text, start = np.repeat(text, number), np.repeat(first, number) + within
            place = (np.cumsum(counts) - counts)[text] + start
            steps = joined(words, STEP)
            found.append((docs[text + row], twins[text + row], start, *[steps[place + i * STEP] for i in range(len(STEPS))]))
        if not found:
            continue
        doc, twin, start, *steps = map(np.concatenate, zip(*found))
        order = np.lexsort((start, twin, doc, *reversed(steps)))
        doc, twin, start, *steps = (a[order] for a in (doc, twin, start, *steps))
        again = ~_changes(doc, twin, start)
        new = _changes(*steps)
        own = mix(doc.view(np.uint64) ^ mix(start.view(np.uint64)))
        steps = [np.where(new, s, own).view(np.int64) for s in steps]
        keep = ~again | new
        arrays = (doc, twin, start.astype(np.int32), ~new, *steps)
        yield pa.RecordBatch.from_arrays([pa.array(a[keep]) for a in arrays], ["doc", "twin", "start", "repeated", *STEPS])


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The suffixes of a subtree, in order, that share a node of full depth with an earlier one."""
    top: list[np.ndarray] | None = None  # the first suffix of the node that the last batch ended in
    for rows in batches:
        if not rows.num_rows:
            continue
        columns = [_numbers(rows[c]) for c in ("doc", "twin", "start", "repeated", *STEPS)]
        joint = [np.concatenate(pair) for pair in zip(top, columns)] if top else columns
        doc, twin, start, repeated, *steps = joint
        common = np.zeros(len(doc), np.int64)  # steps down the tree that a suffix shares with the one before
        below = np.append(False, np.ones(len(doc) - 1, bool))
        for step in steps:
            below[1:] &= step[1:] == step[:-1]
            common += below
        node = np.maximum.accumulate(np.where(common < len(STEPS), np.arange(len(doc)), 0))
        elsewhere = (doc != doc[node]) | (twin != twin[node]) | (start != start[node])
        later = (repeated | elsewhere)[len(doc) - rows.num_rows :]
        top = [a[node[-1:]] for a in joint]
        yield rows.filter(pa.array(later)).select(["doc", "twin", "start"])


def _cut(texts: Texts, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, what is left of each text, and the removed runs: text, first word, end."""
    begins, ends, counts = texts.pieces(WHITE_SPACE)
    offset = np.cumsum(counts) - counts
    change = np.zeros(len(begins) + 1, np.int64)
    np.add.at(change, offset[text] + start, 1)
    np.add.at(change, offset[text] + end, -1)
    gone = np.cumsum(change)[:-1] > 0
    owner = np.repeat(np.arange(len(texts)), counts)
    # Removed runs end where a text ends.
    edge = np.append(True, owner[1:] != owner[:-1])[: len(owner)]
    opens = np.flatnonzero(gone & (edge | ~np.append(False, gone[:-1])))
    closes = np.flatnonzero(gone & (np.append(edge[1:], True) | ~np.append(gone[1:], False))) + 1 if len(owner) else opens
    # Each word left is copied with one byte more, which becomes a space.
    begins, ends, left = begins[~gone], ends[~gone], owner[~gone]
    size = ends - begins + 1
    last = np.cumsum(size) - 1
    place = np.arange(size.sum()) + np.repeat(begins - (last + 1 - size), size)
    data = np.append(texts.data, np.uint8(32))[place]
    data[last] = 32
    stop = np.append(0, last + 1)[np.searchsorted(left, np.arange(len(texts) + 1))]
    kept = [data[a : max(a, b - 1)].tobytes() for a, b in zip(stop[:-1].tolist(), stop[1:].tolist())]
    run_owner = owner[opens]
    return counts, kept, run_owner, opens - offset[run_owner], closes - offset[run_owner]


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        n_words, kept, starts, ends = [], [], [], []
        for row, texts in runs_of_texts(rows["text"]):
            spans = rows["spans"].slice(row, len(texts))
            text = np.repeat(np.arange(len(texts)), _numbers(spans.value_lengths().fill_null(0)))
            start, end = (_numbers(a).astype(np.int64) for a in spans.flatten().flatten())
            counts, left, owner, opens, closes = _cut(texts, text, start, end)
            cuts = np.searchsorted(owner, np.arange(1, len(texts)))
            n_words.append(counts)
            kept += left
            starts += np.split(opens, cuts)
            ends += np.split(closes, cuts)
        counts = np.concatenate(n_words) if n_words else np.zeros(0, np.int64)
        arrays = [rows["doc_id"], pa.array(counts, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()), lists_of(starts), lists_of(ends)]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_words", "kept", "starts", "ends"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut from every text the passages of 20 words or more that occur earlier, in this text or another one.

    Words are what white space separates.  Returns ``doc_id``, ``n_words``, ``kept`` (the words left, joined by
    single spaces) and ``removed``, the removed runs as ``start`` and ``end`` word.  A word goes if it lies in any
    20 words that also start in a text with a smaller ``doc_id``, or earlier in the same text; the texts are judged
    as they are given.  Null texts count as empty, a null ``doc_id`` comes after all others, different texts with
    equal ids come in the order of a hash, and repeated rows are one document whose result each of them gets.
    Other columns are ignored.
    """
    place = ["doc", "twin"]
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc"),
        F.hash("text").alias("twin"),
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
    )
    sifted = rows.mapInArrow(_sift, "doc long, twin int, first int, number int, run long, stretch long, state byte")
    copy = F.rank().over(Window.partitionBy("run", "stretch").orderBy(*place, "first"))
    same_run = Window.partitionBy("run")
    several = F.min("stretch").over(same_run) != F.max("stretch").over(same_run)
    state = F.when(F.col("state") != _ASKED, F.col("state")).when(F.col("copy") > 1, _REPEATED).when(F.col("several"), _OPEN)
    judged = (
        sifted.withColumn("copy", copy).withColumn("several", several)
        .select(*place, "first", "number", state.alias("state"))
        .where("state IS NOT NULL")
    )
    judged = reliable_checkpoint(judged)

    def spans(found: DataFrame, start: str, end: str) -> DataFrame:
        """One row for each text, which its length bounds."""
        return found.groupBy(*place).agg(F.collect_list(F.struct(F.expr(start).alias("start"), F.expr(end).alias("end"))).alias("spans"))

    still_open = spans(judged.where(F.col("state") == _OPEN), "first", "number")
    suffixes = rows.join(still_open.hint("shuffle_hash"), place).mapInArrow(
        _suffixes, "doc long, twin int, start int, repeated boolean, " + ", ".join(f"{s} long" for s in STEPS)
    )
    subtrees = suffixes.repartitionByRange(*STEPS).sortWithinPartitions(*STEPS, *place, "start")
    repeated = subtrees.mapInArrow(_sweep, "doc long, twin int, start int").select(*place, "start", F.lit(1).alias("number"))
    whole = judged.where(F.col("state") == _REPEATED).select(*place, F.col("first").alias("start"), "number")
    gone = spans(whole.unionByName(repeated), "start", f"start + number + {LENGTH - 1}")
    result = rows.join(gone.hint("shuffle_hash"), place, "left").mapInArrow(
        _remove, "doc_id long, n_words long, kept string, starts array<long>, ends array<long>"
    )
    removed = F.transform(F.arrays_zip("starts", "ends"), lambda s: F.struct(s["starts"].alias("start"), s["ends"].alias("end")))
    return result.select("doc_id", "n_words", "kept", removed.alias("removed"))
