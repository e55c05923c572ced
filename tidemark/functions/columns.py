"""Column expressions for change records, times and landing paths.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and never crosses into Python at run time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# The change record carries its own bookkeeping columns.  The entity key is
# ``id``; the operation code says whether the change is a delete (code 1).
OPERATION = "gwcbi___operation"
SEQUENCE_HEX = "gwcbi___seqval_hex"

# Bookkeeping columns that the current-state view removes.  The key and the
# operation column stay.
CDC_BOOKKEEPING = (
    "gwcbi___seqval_hex",
    "gwcbi___seqval",
    "gwcbi___lsn",
    "gwcbi___tx_id",
    "gwcbi___payload_ts_ms",
    "gwcbi___connector_ts_ms",
)

# Sequences are variable-width hex strings.  Left-padded with '0' to this width
# they order changes when compared as binary strings; longer values keep their
# first 32 characters.
SEQUENCE_WIDTH = 32

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sequence_key(col: str | Column = SEQUENCE_HEX, width: int = SEQUENCE_WIDTH) -> Column:
    """The ordering key of a change: its hex sequence zero-padded to ``width``.

    ``lpad`` also cuts longer strings to ``width``.  The comparison is binary, so
    lower-case hex digits rank above upper-case ones and '10' ranks above 'F'.
    Never convert to a number: sequences are wider than 64 bits.
    """
    return F.lpad(_col(col), width, "0")


def delete_flag(col: str | Column = OPERATION) -> Column:
    """'Y' when the operation code is 1, otherwise 'N' (NULL included)."""
    return F.when(_col(col).cast("string") == "1", F.lit("Y")).otherwise(F.lit("N"))


def epoch_ms_to_utc(col: str | Column) -> Column:
    """Epoch milliseconds as a UTC wall-clock ``timestamp_ntz``.

    Built on ``timestampadd`` from the epoch so that the session time zone does
    not matter.
    """
    return F.timestamp_add("MILLISECOND", _col(col), F.expr(_EPOCH_NTZ))


def utc_wall_clock(col: str | Column) -> Column:
    """The UTC wall-clock time (``timestamp_ntz``) of an instant (``timestamp``)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(col)), F.expr(_EPOCH_NTZ))


def _format(value: datetime | str) -> str:
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            raise ValueError("pass naive datetimes; they are read as UTC wall-clock times")
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return str(value)


def ntz_literal(value: datetime | str) -> Column:
    """A ``timestamp_ntz`` literal from a naive datetime or 'YYYY-MM-DD HH:MM:SS' text."""
    return F.expr(f"TIMESTAMP_NTZ'{_format(value)}'")


def utc_instant_literal(value: datetime | str) -> Column:
    """A ``timestamp`` (instant) literal for a UTC wall-clock time."""
    return F.expr(f"TIMESTAMP_LTZ'{_format(value)}+00:00'")


def minute_boundaries_between(start: str | Column, end: str | Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``.

    Both sides are cut to the start of their minute before subtracting, so
    00:00:59 to 00:21:00 counts 21.
    """
    return F.timestamp_diff(
        "MINUTE", F.date_trunc("minute", _col(start)), F.date_trunc("minute", _col(end))
    )


def first_segment(path: str | Column) -> Column:
    """Text before the first '/' of a relative path (the whole text without one)."""
    return F.substring_index(_col(path), "/", 1)


def after_first_segment(path: str | Column) -> Column:
    """Text after the first '/' of a relative path."""
    p = _col(path)
    return F.substring(p, F.instr(p, "/") + 1, F.length(p))


def file_name(path: str | Column) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(_col(path), "/", -1)
