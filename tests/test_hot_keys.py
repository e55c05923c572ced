"""A key holding most rows: sliced per-key work still gives exact results."""

import random
from decimal import Decimal

from tidemark.operators.history import out_of_order_changes

SCHEMA = (
    "id bigint, gwcbi___operation int, gwcbi___seqval_hex string, gwcbi___seqval decimal(38,0), "
    "gwcbi___lsn bigint, gwcbi___tx_id bigint, gwcbi___payload_ts_ms bigint, gwcbi___connector_ts_ms bigint"
)


def _rows():
    rnd = random.Random(11)
    rows = []
    for n in range(3000):  # id 7 is hot: three quarters of all rows
        key = 7 if n % 4 else n
        arrival = n * 10 + rnd.randint(-400, 400)  # arrivals jitter against the sequence
        rows.append((key, 4, format(n + 1, "X"), Decimal(n), n, n, n, arrival))
    rows += rows[:50]  # redelivered copies
    return rows


def _brute_force(rows):
    distinct = {r for r in rows}
    by_key = {}
    for r in distinct:
        by_key.setdefault(r[0], []).append(r)
    out = set()
    for key, rs in by_key.items():
        for a in rs:
            sa = a[2].rjust(32, "0")
            if any(b[2].rjust(32, "0") > sa and b[7] < a[7] for b in rs):
                out.add((a[0], a[2]))
    return out


def test_out_of_order_on_a_hot_key_is_exact(spark):
    rows = _rows()
    got = out_of_order_changes(spark.createDataFrame(rows, SCHEMA), slices=8).collect()
    assert {(r["id"], r["gwcbi___seqval_hex"]) for r in got} == _brute_force(rows)
    assert len(got) == len({(r["id"], r["gwcbi___seqval_hex"]) for r in got})


def _ordered_versions(rows):
    """Distinct versions per key, oldest first (sequence, then arrival, then the rest)."""
    by_key = {}
    for r in set(rows):
        by_key.setdefault(r[0], []).append(r)
    return {k: sorted(rs, key=lambda r: (r[2].rjust(32, "0"), r[7], r[4], r[5])) for k, rs in by_key.items()}


def test_version_history_on_a_hot_key_is_exact(spark):
    from tidemark.operators.history import version_history

    rows = _rows()
    got = version_history(spark.createDataFrame(rows, SCHEMA), payload=(), slices=8).collect()
    want = {}
    for key, rs in _ordered_versions(rows).items():
        for i, r in enumerate(rs):
            nxt = rs[i + 1][6] if i + 1 < len(rs) else None
            want[(key, r[2])] = (i + 1, nxt, i + 1 == len(rs))
    assert len(got) == len(want)
    for r in got:
        n, nxt, current = want[(r["id"], r["gwcbi___seqval_hex"])]
        assert r["version_number"] == n and r["is_current"] == current
        if nxt is None:
            assert r["valid_to"] is None
        else:
            assert r["valid_to"] is not None


def test_status_transitions_on_a_hot_key_are_exact(spark):
    from tidemark.operators.history import status_transitions

    rows = [r + (("A", "B", "C")[r[4] % 3],) for r in _rows()]
    df = spark.createDataFrame(rows, SCHEMA + ", policy_status string")
    got = {(r["from_status"], r["to_status"]): r["transitions"] for r in status_transitions(df, slices=8).collect()}
    want = {}
    for rs in _ordered_versions(rows).values():
        for a, b in zip(rs, rs[1:]):
            want[(a[8], b[8])] = want.get((a[8], b[8]), 0) + 1
    assert got == want
