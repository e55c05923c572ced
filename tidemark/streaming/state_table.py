"""A stored current-state table kept up to date batch by batch.

The table holds, per key, the whole newest change seen so far (bookkeeping
columns included, so later batches can be ranked against it).  A batch is first
reduced to its newest change per key and appended as a small delta; readers rank
the last whole state together with the deltas after it, exactly as the batch
current-state query does over all changes.  So a change older by sequence than the
stored row never replaces it, and the result does not depend on how changes were split.

Every ``compact_after`` deltas, a merge writes the whole state anew instead.  A merge
ends with one row in an append-only commit log.  A stop before that leaves a folder that
no reader sees, so the table is as before or after the batch; a replayed batch is
recognised by its key and skipped.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidemark.functions import OPERATION, delete_flag
from tidemark.operators.merge import DELETE_FLAG, KEY, latest_change_per_key, strip_cdc_columns

_COMMIT_SCHEMA = "version bigint, batch_key string, data_path string, whole boolean"


class CurrentStateTable:
    """Newest change per key, maintained by merging batches of changes.

    One writer per table.  A greater ``compact_after`` makes merges cheaper and reads dearer.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str] = (KEY,), compact_after: int = 12):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = tuple(keys)
        self.compact_after = compact_after
        self._version = -1
        self._paths: list[str] | None = None

    @property
    def _commit_path(self) -> str:
        return f"{self.path}/_commits"

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).parquet(self._commit_path)
        except AnalysisException:
            return self.spark.createDataFrame([], _COMMIT_SCHEMA)

    def _parts(self) -> list[str]:
        """Folders of the last whole state and the deltas after it."""
        if self._paths is None:
            log = self._log()
            start = log.where("whole").agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]
            # At most ``compact_after`` + 1 rows.
            rows = log.where(F.col("version") >= start).orderBy("version").collect()
            self._paths = [r["data_path"] for r in rows]
            self._version = rows[-1]["version"] if rows else -1
        return self._paths

    def has_batch(self, batch_key: str) -> bool:
        return not self._log().where(F.col("batch_key") == batch_key).isEmpty()

    def _newest(self, parts: list[DataFrame]) -> DataFrame:
        together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        return latest_change_per_key(together, self.keys)

    def merge(self, changes: DataFrame, batch_key: str) -> bool:
        """Merge one batch of changes; False (no change) when already applied."""
        if self.has_batch(batch_key):
            return False
        paths = self._parts()
        whole = len(paths) > self.compact_after
        stored = [self.spark.read.parquet(p) for p in paths] if whole else []
        version = self._version + 1
        data_path = f"{self.path}/v{version:012d}-{uuid.uuid4().hex}"
        self._newest([*stored, changes]).write.mode("errorifexists").parquet(data_path)
        row = self.spark.createDataFrame([(version, batch_key, data_path, whole)], _COMMIT_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self._commit_path)
        self._version = version
        self._paths = [data_path] if whole else [*paths, data_path]
        return True

    def latest_changes(self) -> DataFrame | None:
        """The stored newest change per key, every column kept."""
        paths = self._parts()
        return self._newest([self.spark.read.parquet(p) for p in paths]) if paths else None

    def state(self) -> DataFrame | None:
        """The current state: bookkeeping dropped, soft-delete flag added."""
        rows = self.latest_changes()
        if rows is None:
            return None
        return strip_cdc_columns(rows).withColumn(DELETE_FLAG, delete_flag(OPERATION))

    def foreach_batch(self, prefix: str = "epoch"):
        """A ``foreachBatch`` callback merging each micro-batch exactly once.

        Micro-batch ids survive restarts from the same checkpoint, so a batch
        re-run after a failure carries the same key and is skipped.
        """

        def apply(batch: DataFrame, batch_id: int) -> None:
            self.merge(batch, f"{prefix}-{batch_id}")

        return apply
