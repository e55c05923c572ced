"""Properties of the merge on generated changelogs, against a brute force."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators import merge

SCHEMA = (
    "id bigint, gwcbi___operation int, gwcbi___seqval_hex string, gwcbi___seqval decimal(38,0), "
    "gwcbi___lsn bigint, gwcbi___tx_id bigint, gwcbi___payload_ts_ms bigint, gwcbi___connector_ts_ms bigint, "
    "policy_status string"
)

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from([1, 2, 3, None]),
        st.sampled_from([1, 2, 4, None]),
        st.one_of(st.none(), st.text(alphabet="019aAfF", min_size=1, max_size=4)),
        st.integers(0, 3),
        st.sampled_from(["a", "b", None]),
    ),
    min_size=1,
    max_size=25,
)


def _rows(raw):
    return [(i, op, seq, Decimal(0), lsn, 1, 1, lsn, status) for i, op, seq, lsn, status in raw]


def _brute_force(rows):
    """Newest change per id: padded sequence (NULL first), then the tie-breakers."""
    best = {}

    def key(r):
        seq = r[2]
        # Descending order with NULL sequences first: NULL gets the top rank.
        return (seq is None, (seq or "").rjust(32, "0")[:32] if seq is not None else "", r[7], r[4], r[5])

    for r in rows:
        if r[0] not in best or key(r) > key(best[r[0]]):
            best[r[0]] = r
    return {i: (r[1], r[2]) for i, r in best.items()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows_strategy, st.randoms())
def test_merge_is_order_split_and_copy_independent(spark, raw, rnd):
    rows = _rows(raw)
    shuffled = rows + rows[: len(rows) // 2]  # redelivered copies
    rnd.shuffle(shuffled)
    got = merge.latest_change_per_key(spark.createDataFrame(shuffled, SCHEMA).repartition(3)).collect()
    by_id = {r["id"]: (r["gwcbi___operation"], r["gwcbi___seqval_hex"]) for r in got}
    want = _brute_force(rows)
    # Rows tied on sequence and every tie-breaker may differ only in other columns.
    assert by_id.keys() == want.keys()
    for i in want:
        assert by_id[i][1] == want[i][1]
