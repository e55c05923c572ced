"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb


def data_dir() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 (and the odd-rows copy)."""
    return os.environ["TEST_DATA_DIR"]


def duck_connection(sf_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``sf_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(sf_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def without_ties(sf_dir: str, folder: str) -> str:
    """A copy of the tables in which different changes of an entity never tie for its state; returns the folder.

    Any change with the greatest sequence may count as the state, so two engines can only be compared where there is one.
    Of changes that are equal in all columns that rank them, all copies of one stay.
    """
    con = duck_connection(sf_dir)
    for (name,) in con.execute("SELECT view_name FROM duckdb_views() WHERE NOT internal").fetchall():
        rows = f'SELECT * FROM "{name}"'
        if name in ("pa_policy", "cl_claim"):
            rows = f"""SELECT * EXCLUDE place FROM (
                SELECT *, dense_rank() OVER (PARTITION BY id, lpad(gwcbi___seqval_hex, 32, '0'), gwcbi___connector_ts_ms, gwcbi___lsn, gwcbi___tx_id
                                             ORDER BY hash(t), t::VARCHAR) AS place FROM "{name}" t) WHERE place = 1"""
        con.execute(f"COPY ({rows}) TO '{folder}/{name}.parquet' (FORMAT parquet)")
    return folder


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, int):
        return v
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((canon(k), canon(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(canon(x) for x in row) for row in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(canon(x) for x in row) for row in con.execute(sql).fetchall())


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _floats_masked(row: tuple) -> tuple:
    return tuple("<float>" if isinstance(v, float) else v for v in row)


def assert_same(left: Counter, right: Counter, label: str = "") -> None:
    """Equal multisets of rows; floats equal within a relative 1e-7."""
    only_left = left - right
    only_right = right - left
    # Pair leftover rows that differ only in float rounding.
    for row in list(only_left.elements()):
        match = next(
            (r for r in only_right if only_right[r] > 0 and _floats_masked(r) == _floats_masked(row) and _close(r, row)),
            None,
        )
        if match is not None:
            only_left[row] -= 1
            only_right[match] -= 1
    only_left, only_right = +only_left, +only_right
    assert not only_left and not only_right, (
        f"{label}: {sum(only_left.values())} rows only in Spark, {sum(only_right.values())} only in SQL; "
        f"e.g. spark={list(only_left)[:2]} sql={list(only_right)[:2]}"
    )
