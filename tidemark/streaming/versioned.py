"""Tables replaced whole by atomic versions, for exactly-once stream sinks.

Without a transactional table format, replacing a Parquet folder in place is
not atomic: a reader (or a crash) can see half of it.  A versioned table
writes each new version to a fresh folder and then appends one row to an
append-only commit log; readers use the newest committed version.  A crash
before the commit leaves an unreferenced folder and the previous version in
force.  Each commit also records the key of the batch it applied, so a batch
replayed after a failure is recognised and skipped.

Versions are read back from storage, so a long-running stream never grows a
lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_COMMIT_SCHEMA = "version bigint, batch_key string, data_path string"


class VersionedTable:
    """A table whose content is the newest committed version folder.

    One writer per table: the writer keeps the commit log's head in memory
    after reading it once, so a commit costs one data write and one log row.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._head: tuple[int, str] | None = None
        self._keys: set[str] | None = None

    @property
    def _commit_path(self) -> str:
        return f"{self.path}/_commits"

    def commits(self) -> DataFrame:
        """The commit log: one row per committed version."""
        try:
            return self.spark.read.parquet(self._commit_path)
        except AnalysisException:
            return self.spark.createDataFrame([], _COMMIT_SCHEMA)

    def _load(self) -> None:
        if self._keys is not None:
            return
        log = self.commits()
        # The log holds one small row per commit; its head and keys are what the writer needs.
        latest = log.orderBy(F.col("version").desc()).limit(1).collect()
        self._head = (latest[0]["version"], latest[0]["data_path"]) if latest else None
        self._keys = {r["batch_key"] for r in log.select("batch_key").distinct().collect()}

    def has_batch(self, batch_key: str) -> bool:
        """Whether a batch with this key has been committed already."""
        self._load()
        return batch_key in self._keys

    def read(self) -> DataFrame | None:
        """The newest committed version, or None before the first commit."""
        self._load()
        if self._head is None:
            return None
        return self.spark.read.parquet(self._head[1])

    def commit(self, df: DataFrame, batch_key: str) -> int:
        """Write ``df`` as a new version and commit it; returns the version."""
        self._load()
        version = self._head[0] + 1 if self._head else 0
        data_path = f"{self.path}/v{version:012d}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(data_path)
        row = self.spark.createDataFrame([(version, batch_key, data_path)], _COMMIT_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self._commit_path)
        self._head = (version, data_path)
        self._keys.add(batch_key)
        return version
