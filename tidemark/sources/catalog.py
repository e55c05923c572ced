"""The warehouse catalog and exact row counts of raw tables.

A catalog listing has ``table_catalog, table_schema, table_name, table_type``
('BASE TABLE' or 'VIEW'), ``is_temporary``, ``created`` and ``last_ddl``.
Row counts are exact: each raw table gives a one-row ``count`` aggregate,
which reads no data columns (Parquet footers and row groups only).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def raw_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per raw table: upper-cased ``table_name`` and its ``row_count``."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name.upper()).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_inventory(catalog: DataFrame, counts: DataFrame, layer: str) -> DataFrame:
    """Tables and views of ``layer`` with exact raw row counts.

    A base table with no data counts 0; a view has NULL.  Catalog copies (same
    catalog, schema and name) are kept once.
    """
    entries = catalog.where(F.col("table_schema") == layer).dropDuplicates(
        ["table_catalog", "table_schema", "table_name"]
    )
    c = counts.select(F.upper("table_name").alias("__name"), "row_count")
    j = entries.join(c, F.upper(entries["table_name"]) == c["__name"], "left")
    row_count = F.when(F.col("table_type") == "BASE TABLE", F.coalesce("row_count", F.lit(0))).cast("bigint")
    return j.select("table_schema", "table_name", "table_type", "is_temporary", row_count.alias("row_count"), "last_ddl")
