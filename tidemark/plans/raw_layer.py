"""A layer of raw tables under one root folder: ``<root>/<table name>``.

Table folders are named by the lower-cased table name.  The layer is its own catalog: each table's folder says when
the table was created and when its definition last changed, so every session lists the same tables.  Merged
views are built over tables registered in a Spark database, which loads keep up to date.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tidemark.sources.catalog import raw_row_counts, table_inventory
from tidemark.sources.raw_tables import create_raw_table, read_raw_table, read_schema, register_raw_table, state_of


class RawLayer:
    """Raw tables stored under ``root``, one folder per table; ``database`` is the layer's schema name."""

    def __init__(self, spark: SparkSession, root: str, database: str = "feed_pa_raw"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database.lower()

    def path(self, table: str) -> str:
        return f"{self.root}/{table.lower()}"

    def exists(self, table: str) -> bool:
        return read_schema(self.spark, self.path(table)) is not None

    def schema(self, table: str) -> T.StructType | None:
        return read_schema(self.spark, self.path(table))

    def create(self, table: str, schema: T.StructType, as_of: datetime | str | None = None) -> bool:
        """Create the table empty unless it exists; ``as_of`` (UTC, default now) is noted as the time."""
        return create_raw_table(self.spark, self.path(table), schema, as_of)

    def read(self, table: str) -> DataFrame:
        return read_raw_table(self.spark, self.path(table))

    def register(self, table: str) -> str:
        """Register ``table`` in the Spark catalog, where later loads show at once; returns its name."""
        name = f"`{self.database}`.`{table.lower()}`"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        register_raw_table(self.spark, self.path(table), name)
        return name

    def _changes(self) -> dict[str, list[str]]:
        """The times of all changes of each table's definition, oldest first."""
        states = {}
        try:
            found = self.spark.read.text(f"{self.root}/*/_schema").select("value", "_metadata.file_path").collect()
        except AnalysisException:  # no table yet
            return {}
        for text, file in found:
            states.setdefault(file.split("/_schema/")[0].rsplit("/", 1)[-1], []).append(state_of("", text))
        return {t: [s.changed_at for s in sorted(found, key=lambda s: s.version)] for t, found in sorted(states.items())}

    def tables(self) -> list[str]:
        """The lower-cased names of the layer's tables, ascending."""
        return list(self._changes())

    def catalog(self, table_catalog: str = "FEEDDB") -> DataFrame:
        """The layer's tables as catalog rows: names in upper case, ``created`` and ``last_ddl``.

        A definition changes when a column is added, a type widened or the table rebuilt.
        """
        rows = [(table_catalog, self.database.upper(), t.upper(), "BASE TABLE", "NO", at[0], at[-1]) for t, at in self._changes().items()]
        listed = self.spark.createDataFrame(
            rows, "table_catalog string, table_schema string, table_name string, table_type string, is_temporary string, created string, last_ddl string"
        )
        instant = lambda c: F.to_timestamp(F.concat(c, F.lit("+00:00"))).alias(c)
        return listed.select(*listed.columns[:5], instant("created"), instant("last_ddl"))

    def inventory(self) -> DataFrame:
        """The catalog with the exact number of rows of every table."""
        counts = {t: self.read(t) for t in self.tables()}
        if not counts:
            return table_inventory(self.catalog(), self.spark.createDataFrame([], "table_name string, row_count long"), self.database.upper())
        return table_inventory(self.catalog(), raw_row_counts(counts), self.database.upper())
