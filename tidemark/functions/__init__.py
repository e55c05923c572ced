"""Column expressions shared by the operators."""

from tidemark.functions.columns import (
    CDC_BOOKKEEPING,
    OPERATION,
    SEQUENCE_HEX,
    SEQUENCE_WIDTH,
    delete_flag,
    epoch_ms_to_utc,
    first_segment,
    after_first_segment,
    file_name,
    minute_boundaries_between,
    ntz_literal,
    sequence_key,
    utc_instant_literal,
    utc_wall_clock,
)

__all__ = [
    "CDC_BOOKKEEPING",
    "OPERATION",
    "SEQUENCE_HEX",
    "SEQUENCE_WIDTH",
    "delete_flag",
    "epoch_ms_to_utc",
    "first_segment",
    "after_first_segment",
    "file_name",
    "minute_boundaries_between",
    "ntz_literal",
    "sequence_key",
    "utc_instant_literal",
    "utc_wall_clock",
]
