"""Changelog merge: from an append-only changelog to the current state.

A changelog holds many changes per entity.  The current state of an entity is
its change with the greatest sequence (the hex sequence zero-padded to 32
characters, compared as binary text, a NULL sequence ranking first), taken
whole.  Deletes are not removed: they stay as rows flagged ``etl_del_fl = 'Y'``
and a later insert revives the entity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import (
    CDC_BOOKKEEPING,
    OPERATION,
    SEQUENCE_HEX,
    delete_flag,
    epoch_ms_to_utc,
    sequence_key,
)
from tidemark.operators.topn import keep_first

DELETE_FLAG = "etl_del_fl"
KEY = "id"
# Columns added by the raw-table writer; never part of a view.
LOAD_COLUMNS = ("_batch",)

# Bookkeeping columns used only to make ties between different rows with the
# same sequence resolve the same way on every run.  Any tied row is correct.
TIE_BREAKERS = ("gwcbi___connector_ts_ms", "gwcbi___lsn", "gwcbi___tx_id")


def change_order(df: DataFrame, seq_col: str = SEQUENCE_HEX, newest_first: bool = True) -> list[Column]:
    """The ordering of changes by sequence, with stable tie-breakers.

    After the sequence, later arrival wins, then the greater log position and
    transaction id (NULL last).  No other column takes part, so a query reads
    only the columns it needs.
    ``newest_first=False`` gives the exact reverse, oldest first.
    """
    breakers = [c for c in TIE_BREAKERS if c in df.columns]
    if newest_first:
        return [sequence_key(seq_col).desc_nulls_first()] + [F.col(c).desc_nulls_last() for c in breakers]
    return [sequence_key(seq_col).asc_nulls_last()] + [F.col(c).asc_nulls_first() for c in breakers]


def latest_change_per_key(
    changes: DataFrame, keys: Sequence[str] = (KEY,), seq_col: str = SEQUENCE_HEX
) -> DataFrame:
    """The whole newest change of each key, every column kept unchanged."""
    return keep_first(changes, list(keys), change_order(changes, seq_col))


def flag_deleted_changes(changes: DataFrame) -> DataFrame:
    """Every change with its soft-delete flag: 'Y' for operation 1, else 'N'."""
    return changes.select(KEY, SEQUENCE_HEX, OPERATION, delete_flag(OPERATION).alias(DELETE_FLAG))


def strip_cdc_columns(df: DataFrame) -> DataFrame:
    """Drop the six bookkeeping columns; missing ones are simply absent.

    ``drop`` ignores names that are not there, unlike ``SELECT * EXCEPT``.
    The key, the operation and the payload keep their order.
    """
    return df.drop(*CDC_BOOKKEEPING, *LOAD_COLUMNS)


def current_state(changes: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Current state of every entity: newest change, bookkeeping dropped, flagged.

    Plans as scan -> sort -> partial WindowGroupLimit -> one hash exchange on
    the key -> sort -> final WindowGroupLimit -> window.
    """
    latest = latest_change_per_key(changes, keys)
    return strip_cdc_columns(latest).withColumn(DELETE_FLAG, delete_flag(OPERATION))


def state_as_of(changes: DataFrame, as_of_ms: int, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Current state as the feed knew it at ``as_of_ms`` (epoch ms of arrival).

    The filter on the connector time reaches the Parquet scan.
    """
    known = changes.where(F.col("gwcbi___connector_ts_ms") <= F.lit(as_of_ms))
    return current_state(known, keys)


def deleted_entities(changes: DataFrame, label: str) -> DataFrame:
    """Entities whose newest change is a delete, with the delete's source time."""
    latest = latest_change_per_key(changes.select(KEY, OPERATION, SEQUENCE_HEX, label, "gwcbi___payload_ts_ms",
                                                  *[c for c in TIE_BREAKERS if c in changes.columns]))
    return latest.where(F.col(OPERATION) == 1).select(
        KEY, label, epoch_ms_to_utc("gwcbi___payload_ts_ms").alias("deleted_at")
    )


def current_state_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: raw rows, current rows, and live against deleted entities.

    ``tables`` maps the reported table name to its changelog.  Each table gives
    two one-row aggregates (raw count, current-state counts) that are unioned and
    summed per table, so no join is needed.
    """
    parts = []
    for name, changes in tables.items():
        raw = changes.agg(F.count(F.lit(1)).alias("raw_rows")).select(
            F.lit(name).alias("table_name"),
            "raw_rows",
            F.lit(0).cast("bigint").alias("current_rows"),
            F.lit(0).cast("bigint").alias("live_rows"),
            F.lit(0).cast("bigint").alias("deleted_rows"),
        )
        ordering = [c for c in TIE_BREAKERS if c in changes.columns]
        state = latest_change_per_key(changes.select(KEY, OPERATION, SEQUENCE_HEX, *ordering)).agg(
            F.count(F.lit(1)).alias("current_rows"),
            F.count_if(delete_flag(OPERATION) == "N").alias("live_rows"),
            F.count_if(delete_flag(OPERATION) == "Y").alias("deleted_rows"),
        ).select(F.lit(name).alias("table_name"), F.lit(0).cast("bigint").alias("raw_rows"),
                 "current_rows", "live_rows", "deleted_rows")
        parts += [raw, state]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("table_name").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("raw_rows", "current_rows", "live_rows", "deleted_rows")]
    )
