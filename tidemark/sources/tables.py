"""Named Parquet tables under one root folder (``<root>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, root: str, names: dict[str, str]) -> dict[str, DataFrame]:
    """Read several tables, keyed by the label given for each file name."""
    return {label: read_table(spark, root, name) for label, name in names.items()}
