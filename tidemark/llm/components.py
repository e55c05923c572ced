"""Connected components of very many links, by union-find within tasks and pointer jumping between them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.history import reliable_checkpoint


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a task's links by one from each node to the lowest node it is connected with."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (up := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[up]
        return node

    for rows in batches:
        for a, b in zip(rows["node"].to_pylist(), rows["up"].to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    below = [n for n in parent if root(n) != n]
    yield pa.RecordBatch.from_arrays([pa.array(below, pa.int64()), pa.array([root(n) for n in below], pa.int64())], ["node", "up"])


def lowest_connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the lowest node of its component, for every node but the roots; ``links`` has ``node`` and ``up``.

    A node with very many links sends at most one row per task through the shuffle.  Each round halves the
    way to the root; it ends when every node points straight at one.
    """
    while True:
        forest = links.mapInArrow(_union_find, "node long, up long").repartition("node").mapInArrow(_union_find, "node long, up long")
        forest = reliable_checkpoint(forest)
        lowest = forest.groupBy(F.col("node").alias("up")).agg(F.min("up").alias("next"), F.count(F.lit(1)).alias("n"))
        links = forest.join(lowest, "up", "left").select("node", F.coalesce("next", "up").alias("up"), F.col("next").isNotNull().alias("moved"))
        open_ends = links.agg(F.count_if("moved") + F.count(F.lit(1)) - F.count_distinct("node")).first()[0]
        if not open_ends:
            return forest.withColumnRenamed("up", "root")
        links = links.select("node", "up")
