"""Removal of passages that an earlier document already has, by refining buckets of equal beginnings.

A suffix array would sort all positions by the bytes that follow, first into buckets by the first few bytes
and then, bucket by bucket, by the buckets in which later offsets lie.  Only buckets that hold several
documents need refining, and here only they get it:

1. Of every 50 bytes one position is chosen by its content, so equal strings choose equal positions.
   These positions are put into buckets by their first 20 bytes.
2. A bucket is refined by the bytes around: the stretch of all strings that chose the position.  Of equal
   stretches all but the earliest document's are repeated as a whole.
3. Where a bucket still holds several stretches, each string that chose the position is refined by the buckets
   of its later offsets: the bucket of 20 bytes and the one 20 bytes on give a bucket of 40 bytes, and this one
   with the one that ends at byte 50 gives the final bucket, where the same rule decides.

A bucket's identifier is a 64-bit hash of its first bytes, or of the identifiers that it was refined by, so every task
finds the same ones without a common order.  Per bucket only the earliest document matters.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text_arrays import Texts, lists_of, mix, runs_of_texts
from tidemark.operators.history import reliable_checkpoint

LENGTH = 50
#: Bytes of the first buckets.
PREFIX = 20
#: Bytes of text in one group.
GROUP_BYTES = 16_000_000
_PLACE = np.uint64((1 << 28) - 1)
_PACKED = "part int, known boolean, docs binary, names binary, stretches binary"


@dataclass
class Marks:
    """Chosen positions: the strings that chose one start from ``first`` to ``last`` in text ``owner``.

    ``prefix`` names the bucket of its first bytes (in 52 bits) and ``stretch`` all bytes of those strings (in 40).
    """

    first: np.ndarray
    last: np.ndarray
    owner: np.ndarray
    prefix: np.ndarray
    stretch: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Marks:
        n = len(texts.data)
        if n < LENGTH:
            return cls(*[np.zeros(0, np.int64)] * 3, *[np.zeros(0, np.uint64)] * 2)
        names = first_buckets(texts)
        start = np.arange(len(names))
        # The lowest name among all beginnings within 50 bytes, by windows of doubling width.
        lowest, width = names & ~_PLACE | start.astype(np.uint64) & _PLACE, 1
        while width < LENGTH - PREFIX + 1:
            step = min(width, LENGTH - PREFIX + 1 - width)
            lowest, width = np.minimum(lowest[:-step], lowest[step:]), width + step
        owner = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
        inside = np.flatnonzero(owner[: len(lowest)] == owner[LENGTH - 1 :])
        chosen = lowest[inside]
        begins = np.flatnonzero((np.diff(chosen, prepend=~chosen[:1]) != 0) | (np.diff(inside, prepend=-2) != 1))
        if not len(begins):
            return cls.of(Texts(texts.data[:0], texts.offsets[:1]))
        first, last = inside[begins], np.append(inside[begins[1:] - 1], inside[-1])
        place = first + ((chosen[begins] & _PLACE).astype(np.int64) - first) % (1 << 28)
        return cls(first, last, owner[first], names[place] >> np.uint64(12), texts.hashes.of(first, last + LENGTH) >> np.uint64(24))


def first_buckets(texts: Texts) -> np.ndarray:
    """The bucket of every offset by its first 20 bytes."""
    start = np.arange(max(0, len(texts.data) - PREFIX + 1))
    return texts.hashes.of(start, start + PREFIX)


def refined(names: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The buckets by 50 bytes of the strings at ``start``, given the bucket of every offset by its first 20 bytes.

    Each step joins the bucket reached so far with that of the last offset whose bytes follow it without a gap.
    """
    bucket, length = names[start], PREFIX
    while length < LENGTH:
        offset = min(length, LENGTH - PREFIX)
        bucket, length = mix(bucket * np.uint64(3) + names[start + offset]), offset + PREFIX
    return bucket


def _planes(values: np.ndarray) -> bytes:
    """As many bytes of each number as the largest needs: first all lowest bytes, then the next ones, and so on."""
    values = values.astype(np.uint64)
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def _numbers(planes: pa.Scalar) -> np.ndarray:
    data = np.frombuffer(planes.as_buffer(), np.uint8)
    width = int(data[0])
    out = np.zeros(((len(data) - 1) // width, 8), np.uint8)
    out[:, :width] = data[1:].reshape(width, -1).T
    return out.view(np.uint64).ravel()


def _pack(part: np.ndarray, docs: np.ndarray, names: np.ndarray, stretches: np.ndarray | None = None) -> pa.RecordBatch:
    """One row for each part, with its names in order; without ``stretches`` they are answers."""
    known = stretches is None
    order = np.lexsort((names, part))
    part, docs, names = part[order], docs[order], names[order]
    stretches = names[:0] if known else stretches[order]
    cuts = np.flatnonzero(np.diff(part, prepend=-1))
    spans = list(zip(cuts.tolist(), np.append(cuts[1:], len(part)).tolist())) if len(part) else []
    return pa.RecordBatch.from_arrays(
        [
            pa.array(part[cuts], pa.int32()),
            pa.array([known] * len(spans), pa.bool_()),
            pa.array([_planes(docs[a:b]) for a, b in spans], pa.binary()),
            pa.array([_planes(np.diff(names[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
            pa.array([_planes(stretches[a:b]) for a, b in spans], pa.binary()),
        ],
        ["part", "known", "docs", "names", "stretches"],
    )


def _unpack(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    docs = [_numbers(d).view(np.int64) for d in rows["docs"]]
    names = [np.cumsum(_numbers(n), dtype=np.uint64) for n in rows["names"]]
    stretches = [_numbers(s) for s in rows["stretches"]]
    none = np.zeros(0, np.uint64)
    return np.concatenate([none.view(np.int64), *docs]), np.concatenate([none, *names]), np.concatenate([none, *stretches])


def _done(names: np.ndarray, stretches: np.ndarray | int = 0) -> np.ndarray:
    """The answer that an earlier document has this name in the same stretch."""
    return mix(names + np.uint64(1) + np.uint64(2) * np.asarray(stretches, np.uint64))


def _sorted_buckets(docs: np.ndarray, names: np.ndarray, stretches: np.ndarray):
    """Sort by name, stretch and document; also where names and where stretches begin, and each row's first document and number of the name."""
    order = np.lexsort((docs, stretches, names))
    docs, names, stretches = docs[order], names[order], stretches[order]
    new_name = np.diff(names, prepend=~names[:1]) != 0
    new_stretch = new_name | (np.diff(stretches, prepend=~stretches[:1]) != 0)
    earliest = docs[new_stretch][np.cumsum(new_stretch) - 1]
    return docs, names, stretches, new_name, new_stretch, earliest, np.cumsum(new_name) - 1


def _several(docs: np.ndarray, new_name: np.ndarray, new_stretch: np.ndarray, name: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row whether its name occurs in several documents and different stretches, and the number of stretches."""
    if not len(docs):
        return np.zeros(0, bool), np.zeros(0, np.int64)
    begins = np.flatnonzero(new_name)
    stretches = np.bincount(name, new_stretch).astype(np.int64)
    mixed = (np.minimum.reduceat(docs, begins) != np.maximum.reduceat(docs, begins)) & (stretches > 1)
    return mixed[name], stretches[name]


def _ask(docs: np.ndarray, names: np.ndarray, stretches: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """Send names to the groups that decide on them.

    What is certain from these rows alone is answered at once, so a very common name takes two rows at
    most: copies of a stretch are done, and a name in several stretches and documents is open.
    """
    docs, names, stretches, new_name, new_stretch, earliest, name = _sorted_buckets(docs, names, stretches)
    mixed, count = _several(docs, new_name, new_stretch, name)
    done, open_here = docs > earliest, mixed & new_stretch & (count > 2)
    nth = np.cumsum(new_stretch) - (np.cumsum(new_stretch)[new_name][name] if len(docs) else 0)
    sent = new_stretch & (nth < 2)
    yield _pack((names[sent] % np.uint64(parts)).astype(np.int64), docs[sent], names[sent], stretches[sent])
    answered = np.concatenate((docs[done], docs[open_here]))
    yield _pack(_home(answered, parts), answered, np.concatenate((_done(names[done], stretches[done]), names[open_here])))


def _home(docs: np.ndarray, parts: int) -> np.ndarray:
    """The group that a document's text is in; ids that follow a pattern spread too."""
    return (mix(docs.view(np.uint64)) % np.uint64(parts)).astype(np.int64)


def _answers(asked: DataFrame, parts: int) -> DataFrame:
    """For each document, packed by its group, the names that an earlier one has and those that need refining."""

    def decide(rows: pa.Table) -> pa.Table:
        docs, names, stretches, new_name, new_stretch, earliest, name = _sorted_buckets(*_unpack(rows.filter(pc.invert(rows["known"]))))
        mixed, _ = _several(docs, new_name, new_stretch, name)
        done = docs > earliest
        # Two stretches of one document may stand for more that were not sent, so all of its others stay open.
        by_doc = np.lexsort((docs, name))
        again = np.zeros(len(docs), bool)
        again[by_doc[1:]] = (np.diff(name[by_doc]) == 0) & (np.diff(docs[by_doc]) == 0)
        still = mixed & (~done | again)
        answered = np.concatenate((docs[done], docs[still]))
        new = _pack(_home(answered, parts), answered, np.concatenate((_done(names[done], stretches[done]), names[still])))
        return pa.concat_tables([rows.filter(rows["known"]), pa.Table.from_batches([new])])

    return asked.groupBy("part").applyInArrow(decide, _PACKED)


def _ids(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)


def _squeeze(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Put each text into its group and compress it: it goes through the shuffle twice."""
    for rows in batches:
        part = pa.array(_home(_ids(rows["doc_id"]), parts), pa.int32())
        texts = pa.array([None if t is None else zlib.compress(t, 1) for t in rows["text"].cast(pa.binary()).to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays([part, rows["doc_id"], texts], ["part", "doc_id", "text"])


def _texts(rows: pa.Table) -> pa.Array:
    return pa.array([b"" if t is None else zlib.decompress(t) for t in rows["text"].to_pylist()], pa.large_binary())


class _Answers:
    """Answers for some documents, to look up."""

    def __init__(self, packed: pa.Table):
        docs, names, _ = _unpack(packed)
        self.pairs = np.unique(mix(names + mix(docs.view(np.uint64))))

    def have(self, docs: np.ndarray, names: np.ndarray) -> np.ndarray:
        if not len(self.pairs):
            return np.zeros(len(names), bool)
        wanted = mix(names + mix(docs.view(np.uint64)))
        return self.pairs[np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)] == wanted

    def strings(self, texts: Texts, ids: np.ndarray) -> tuple[Marks, np.ndarray, np.ndarray, np.ndarray]:
        """The marks; which of them are repeated with their stretch; start and document of the strings still open."""
        marks = Marks.of(texts)
        owner = ids[marks.owner]
        done = self.have(owner, _done(marks.prefix, marks.stretch))
        still = ~done & self.have(owner, marks.prefix)
        count = (marks.last - marks.first + 1)[still]
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return marks, done, np.repeat(marks.first[still], count) + within, np.repeat(owner[still], count)


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """Cut from every text what an earlier document has too, in pieces of 50 bytes or more.

    Returns ``doc_id`` (a whole number), ``n_bytes``, ``kept`` (the UTF-8 bytes left, which may break a
    character) and ``removed``, the removed runs as ``start`` and ``end`` byte.  A byte goes if it lies in
    any 50 bytes that also start in a document with a smaller ``doc_id``, in the texts as they are given.
    Null texts count as empty; a null ``doc_id`` comes after all others; documents with equal ids don't
    affect each other.  Other columns are ignored.
    """
    # A group's texts are in one task together, so their number follows the bytes.
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = max(1, -(-size // GROUP_BYTES))

    def first_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ids = _ids(rows["doc_id"])
            found = [(ids[m.owner + row], m.prefix, m.stretch) for row, texts in runs_of_texts(rows["text"]) for m in [Marks.of(texts)]]
            if found:
                yield from _ask(*map(np.concatenate, zip(*found)), parts)

    def string_names(texts: pa.Table, answers: pa.Table) -> pa.Table:
        ids, known = _ids(texts["doc_id"]), _Answers(answers)
        found_docs, found_names, whole = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], _texts(texts)
        for row, run in runs_of_texts(whole):
            _, _, strings, owner = known.strings(run, ids[row : row + len(run)])
            found_docs.append(owner)
            found_names.append(refined(first_buckets(run), strings))
        found = np.concatenate(found_names)
        return pa.Table.from_batches(_ask(np.concatenate(found_docs), found, np.zeros_like(found), parts))

    def cut(texts: pa.Table, answers: pa.Table) -> pa.Table:
        ids, known, whole = _ids(texts["doc_id"]), _Answers(answers), _texts(texts)
        kept, starts, ends = [], [], []
        for row, run in runs_of_texts(whole):
            marks, done, strings, owner = known.strings(run, ids[row : row + len(run)])
            strings = strings[known.have(owner, _done(refined(first_buckets(run), strings)))]
            change = np.zeros(len(run.data) + 1, np.int64)
            np.add.at(change, marks.first[done], 1)
            np.add.at(change, marks.last[done] + LENGTH, -1)
            np.add.at(change, strings, 1)
            np.add.at(change, strings + LENGTH, -1)
            gone = np.cumsum(change)[:-1] > 0
            for a, b in zip(run.offsets[:-1].tolist(), run.offsets[1:].tolist()):
                edges = np.flatnonzero(np.diff(np.concatenate(([False], gone[a:b], [False]))))
                kept.append(run.data[a:b][~gone[a:b]].tobytes())
                starts.append(edges[::2])
                ends.append(edges[1::2])
        return pa.table([texts["doc_id"], pc.binary_length(whole), pa.array(kept, pa.binary()), lists_of(starts), lists_of(ends)], ["doc_id", "n_bytes", "kept", "starts", "ends"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = rows.mapInArrow(lambda batches: _squeeze(batches, parts), "part int, doc_id long, text binary").groupBy("part")
    first = reliable_checkpoint(_answers(rows.mapInArrow(first_names, _PACKED), parts))
    strings = _answers(texts.cogroup(first.groupBy("part")).applyInArrow(string_names, _PACKED), parts)
    # Both uses of the texts stand in one plan, so Spark shuffles them once.
    answers = first.union(strings)
    result = texts.cogroup(answers.groupBy("part")).applyInArrow(
        cut, "doc_id long, n_bytes long, kept binary, starts array<long>, ends array<long>"
    )
    spans = F.transform(F.arrays_zip("starts", "ends"), lambda s: F.struct(s["starts"].alias("start"), s["ends"].alias("end")))
    return result.select("doc_id", "n_bytes", "kept", spans.alias("removed"))
