"""The trie of conversations: every distinct beginning with the conversations that share it.

A burst trie keeps conversations in containers and only splits those that grow too large.  All conversations start in
one container below the root.  A container with too many different ones bursts: it becomes a head of the trie, and its
conversations go on to containers of their own by the next turn.  Conversations that share a long beginning burst
once for each of its turns, all others stay where they are.  At the end each container is small; sorted, its
conversations are swept into nodes in one pass.  The heads above are few and add up what lies below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.history import reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]+"
#: Different conversations in one container.
CAPACITY = 4096

_NODE = "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_words long, first_end long"


class _Node:
    """A node that conversations are still being added to; ``children`` are complete."""

    __slots__ = ("depth", "words", "n", "first", "first_end", "leaves", "saved", "children")

    def __init__(self, depth: int, words: int):
        self.depth, self.words = depth, words
        self.n = self.leaves = self.saved = 0
        self.first = self.first_end = None
        self.children: list[_Node] = []

    def take(self, n: int, first: int) -> None:
        self.n += n
        self.first = first if self.first is None else min(self.first, first)

    def close(self, rows: list[tuple]) -> None:
        """Count the node itself and write its children, whose parent is known only now."""
        self.leaves = self.leaves or 1
        self.saved += (self.n - 1) * self.words
        rows += [child.row(self.first) for child in self.children]

    def row(self, parent: int | None, path: list | None = None, words: list | None = None) -> tuple:
        return self.first, self.depth, parent, self.n, len(self.children), self.leaves, self.saved, self.first_end, path, words


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of whole containers from sorted conversations.  A container's top node comes with its path."""
    path: list[bytes] = []
    words: list[int] = []
    nodes: list[_Node] = []  # from the container's top down to the end of ``path``

    def close(until: int, rows: list[tuple]) -> None:
        """Complete all nodes but the first ``until``."""
        while len(nodes) > until:
            node = nodes.pop()
            node.close(rows)
            if nodes:
                above = nodes[-1]
                above.take(node.n, node.first)
                above.leaves += node.leaves
                above.saved += node.saved
                above.children.append(node)
            else:
                rows.append(node.row(None, path[: node.depth], words[: node.depth]))

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words", "first_end", "path", "path_words"]
    kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 6, pa.list_(pa.binary()), pa.list_(pa.int64())]
    for sequences in batches:
        rows: list[tuple] = []
        for top, ids, counts, n, first in zip(*[sequences[c].to_pylist() for c in ("top", "ids", "words", "n", "first")]):
            common = 0
            while common < min(len(path), len(ids)) and path[common] == ids[common]:
                common += 1
            same = bool(nodes) and nodes[0].depth == top and common >= top
            close(common - top + 1 if same else 0, rows)
            path, words = ids, counts
            for depth in range(top + len(nodes), len(ids) + 1):
                nodes.append(_Node(depth, counts[depth - 1] if depth else 0))
            nodes[-1].take(n, first)
            nodes[-1].first_end = first
        if rows:
            yield batch(rows)
    rows = []
    close(0, rows)
    if rows:
        yield batch(rows)


def _burst(sequences: DataFrame, capacity: int) -> tuple[DataFrame, DataFrame | None]:
    """Each conversation with the depth ``top`` of its container; also those that end at a head, if any burst."""
    still, depth = sequences.withColumn("head", F.slice("ids", 1, 0)), 0
    settled, ended = [], []
    while True:
        full = still.groupBy("head").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") > capacity)
        full = reliable_checkpoint(full)  # fewer rows than conversations / capacity
        if full.isEmpty():
            settled.append(still.withColumn("top", F.lit(depth)))
            break
        settled.append(still.join(full, "head", "left_anti").withColumn("top", F.lit(depth)))
        bursting = still.join(full.select("head"), "head", "left_semi")
        ended.append(bursting.where(F.size("ids") == depth))
        depth += 1
        still = reliable_checkpoint(bursting.where(F.size("ids") >= depth).withColumn("head", F.slice("ids", 1, depth)))
    together = lambda parts: parts[0] if len(parts) == 1 else together([parts[0].unionByName(parts[1]), *parts[2:]])
    return together(settled), together(ended) if ended else None


def _heads(tops: DataFrame, ended: DataFrame) -> DataFrame:
    """The nodes that burst, from the containers' top nodes and the conversations that end at a head; adds ``path``."""
    below = tops.select(
        F.slice("path", F.lit(1), F.col("depth") - 1).alias("above"), "path_words", F.col("n_convs").alias("n"), F.col("conv_id").alias("first"),
        "n_leaves", "saved_words", F.lit(1).alias("tops"), F.lit(None).cast("long").alias("first_end"),
    ).unionByName(
        ended.select(
            F.col("ids").alias("above"), F.col("words").alias("path_words"), "n", "first",
            F.lit(0).alias("n_leaves"), F.lit(0).alias("saved_words"), F.lit(0).alias("tops"), F.col("first").alias("first_end"),
        )
    )
    upwards = below.withColumn("depth", F.explode(F.sequence(F.lit(0), F.size("above"))))
    here = F.col("depth") == F.size("above")
    heads = reliable_checkpoint(
        upwards.groupBy(F.slice("above", F.lit(1), F.col("depth")).alias("path"), "depth").agg(
            F.sum("n").alias("n_convs"), F.min("first").alias("conv_id"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_words").alias("below"),
            F.sum(F.when(here, F.col("tops")).otherwise(0)).alias("tops"), F.max(F.when(here, F.col("first_end"))).alias("first_end"),
            F.first(F.when(F.col("depth") > 0, F.get("path_words", F.col("depth") - 1)).otherwise(0)).alias("words"),
        )
    )
    own = (F.col("n_convs") - 1) * F.col("words")
    saved = (
        heads.select(own.alias("own"), "path", F.explode(F.sequence(F.lit(0), "depth")).alias("to"))
        .groupBy(F.slice("path", F.lit(1), F.col("to")).alias("path")).agg(F.sum("own").alias("own"))
    )
    parent = F.slice("path", F.lit(1), F.col("depth") - 1)
    children = heads.where("depth > 0").groupBy(parent.alias("path")).agg(F.count(F.lit(1)).alias("heads"))
    return heads.join(saved, "path").join(children, "path", "left").select(
        "path", "conv_id", "depth", "n_convs", (F.col("tops") + F.coalesce("heads", F.lit(0))).alias("n_children"), "n_leaves",
        (F.col("below") + F.col("own")).alias("saved_words"), "first_end",
    )


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, capacity: int = CAPACITY) -> tuple[DataFrame, DataFrame]:
    """All distinct beginnings of conversations, and which conversations are equal.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may list more values of ``conv_id``,
    of conversations without turns.  The first result has one row for each distinct sequence of first turns, the
    empty one included: ``conv_id``, the smallest conversation that begins so; ``depth``, its turns;
    ``parent_conv_id``, the ``conv_id`` of the sequence without the last turn (null at depth 0); ``n_convs``, the
    conversations that begin so; ``n_children`` and ``n_leaves``, the longer sequences by one turn, and those that no
    conversation continues; ``saved_words``, the words that storing each shared turn once saves from here on;
    ``first_end``, the smallest conversation that ends here.  The second result has a row for each conversation:
    ``first_end`` and ``conv_id``.

    Turns come in the order of ``turn``, null first, and equal numbers in the order of a hash.  Null roles and texts are
    empty, rows without ``conv_id`` are left out, repeated rows are turns of their own.  Without conversations there is
    no row.  A task holds the turns of a conversation as 16 bytes each, never their texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    identity = F.unhex(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32))
    told = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", identity.alias("id"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")).alias("turn"),
    )
    if conversations is not None:
        listed = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"))
        told = told.unionByName(listed.distinct(), allowMissingColumns=True)
    in_order = told.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    whole = reliable_checkpoint(in_order.select("conv_id", F.col("turns.id").alias("ids"), F.col("turns.words").alias("words")))
    sequences = reliable_checkpoint(
        whole.groupBy("ids").agg(F.first("words").alias("words"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first"))
    )
    ends = whole.select("conv_id", "ids").join(sequences.select("ids", F.col("first").alias("first_end")), "ids").select("first_end", "conv_id")

    contained, ended = _burst(sequences, capacity)
    swept = (
        contained.repartition("head").sortWithinPartitions("top", "ids").select("top", "ids", "words", "n", "first")
        .mapInArrow(_sweep, f"{_NODE}, path array<binary>, path_words array<long>")
    )
    if ended is None:
        return swept.drop("path", "path_words"), ends
    swept = reliable_checkpoint(swept)
    tops = swept.where("path IS NOT NULL")
    heads = reliable_checkpoint(_heads(tops, ended))
    parents = heads.select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    upper = tops.drop("parent_conv_id", "path_words").unionByName(heads)
    upper = upper.withColumn("parent", F.when(F.col("depth") > 0, F.slice("path", F.lit(1), F.greatest(F.col("depth") - 1, F.lit(0)))))
    columns = [c.split()[0] for c in _NODE.split(", ")]
    return swept.where("path IS NULL").select(columns).unionByName(upper.join(parents, "parent", "left").select(columns)), ends


def digest_members(ends: DataFrame) -> DataFrame:
    """``first_end`` and ``digest``: the SHA-256 of each group's ``conv_id`` in ascending order, joined by commas.

    The members are read as a sorted stream, so a group of any size needs no memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, state = None, None
        for rows in batches:
            done = []
            for first, member in zip(rows["first_end"].to_pylist(), rows["conv_id"].to_pylist()):
                if first == group:
                    state.update(b",%d" % member)
                    continue
                if state:
                    done.append((group, state.hexdigest()))
                group, state = first, hashlib.sha256(b"%d" % member)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["first_end", "digest"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([group]), pa.array([state.hexdigest()])], ["first_end", "digest"])

    return ends.repartition("first_end").sortWithinPartitions("first_end", "conv_id").mapInArrow(digest, "first_end long, digest string")
