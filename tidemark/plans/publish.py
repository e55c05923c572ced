"""Publish the merged layer: one current-state view per raw table.

Each view is a persistent Spark SQL view over the raw table's catalog
registration, which every load keeps up to date, so readers always see the newest loaded rows, also after a column's
type has widened.  The view text lists the raw table's columns as they are at publish time; a table whose
columns changed shows up in :func:`views_to_refresh` (its DDL time moved) and
is published again, so views follow added columns.

The view ranks changes with ``row_number() ... = 1`` over the id, which Spark
plans exactly like the DataFrame current-state query: a partial group limit
before the shuffle on the id, then the final one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions import CDC_BOOKKEEPING, OPERATION, SEQUENCE_HEX, SEQUENCE_WIDTH
from tidemark.operators import discovery
from tidemark.operators.merge import DELETE_FLAG, KEY, LOAD_COLUMNS, TIE_BREAKERS
from tidemark.plans.raw_layer import RawLayer
from tidemark.sources.raw_tables import BATCH_COLUMN, SOURCE_FILE_COLUMN


class ViewNotBuildable(ValueError):
    """A raw table lacks what a current-state view needs."""


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def current_state_view_sql(source: str, columns: list[str]) -> str:
    """The SELECT of a current-state view over ``source`` with ``columns``.

    Same ranking and tie-breaking as :func:`tidemark.operators.merge.current_state`.
    """
    lowered = {c.lower(): c for c in columns}
    for needed in (KEY, SEQUENCE_HEX, OPERATION):
        if needed not in lowered:
            raise ViewNotBuildable(f"no {needed} column")
    breakers = [c for c in TIE_BREAKERS if c in lowered]
    order = [f"lpad({_q(SEQUENCE_HEX)}, {SEQUENCE_WIDTH}, '0') DESC NULLS FIRST"]
    order += [f"{_q(lowered[c])} DESC NULLS LAST" for c in breakers]
    dropped = set(CDC_BOOKKEEPING) | set(LOAD_COLUMNS) | {BATCH_COLUMN.lower(), SOURCE_FILE_COLUMN.lower()}
    kept = [_q(lowered[c]) for c in lowered if c not in dropped]
    flag = f"CASE WHEN CAST({_q(OPERATION)} AS STRING) = '1' THEN 'Y' ELSE 'N' END AS {DELETE_FLAG}"
    return (
        f"SELECT {', '.join(kept)}, {flag} FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY {_q(KEY)} ORDER BY {', '.join(order)}) AS __rank "
        f"FROM {source}) WHERE __rank = 1"
    )


def published_views(spark: SparkSession, merged_schema: str = "FEED_PA_MERGED") -> DataFrame:
    """The views that the merged layer has in Spark's catalog: ``table_schema``, ``table_name``, ``table_type``."""
    database = merged_schema.lower()
    views = spark.catalog.listTables(database) if spark.catalog.databaseExists(database) else []
    rows = [(merged_schema, v.name.upper(), "VIEW") for v in views if v.tableType == "VIEW" and not v.isTemporary]
    return spark.createDataFrame(rows, "table_schema string, table_name string, table_type string")


def publish_merged_views(
    spark: SparkSession,
    catalog: DataFrame,
    layer: RawLayer,
    as_of: datetime | str,
    raw_schema: str = "FEED_PA_RAW",
    merged_schema: str = "FEED_PA_MERGED",
) -> DataFrame:
    """Create or replace the view of every table :func:`views_to_refresh` names.

    Views are created in the Spark database named by ``merged_schema`` (lower
    case) under the upper-case table name, in the order of
    ``views_to_refresh`` (descending by name).  A table whose view cannot be
    built fails the job, naming it; views published before it stay.
    """
    names = [r["table_name"] for r in discovery.views_to_refresh(catalog, as_of, raw_schema, merged_schema).collect()]
    database = merged_schema.lower()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(database)}")
    for name in names:
        try:
            source = layer.register(name)
            body = current_state_view_sql(source, spark.table(source).columns)
            spark.sql(f"CREATE OR REPLACE VIEW {_q(database)}.{_q(name.upper())} WITH SCHEMA TYPE EVOLUTION AS {body}")
        except Exception as exc:
            raise ViewNotBuildable(f"table {name.upper()}: cannot publish its merged view: {exc}") from exc
    return spark.createDataFrame([(n.upper(),) for n in names], "table_name string")
