"""Current state on small hand-built changelogs, including odd rows."""

from decimal import Decimal

from tidemark.operators import merge

SCHEMA = (
    "id bigint, gwcbi___operation int, gwcbi___seqval_hex string, gwcbi___seqval decimal(38,0), "
    "gwcbi___lsn bigint, gwcbi___tx_id bigint, gwcbi___payload_ts_ms bigint, gwcbi___connector_ts_ms bigint, "
    "policy_status string"
)


def change(id_, op, seq, status, arrived=1):
    return (id_, op, seq, Decimal(0), 1, 1, arrived, arrived, status)


def state(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return {r["id"]: (r["policy_status"], r["etl_del_fl"]) for r in merge.current_state(df).collect()}


def test_padded_hex_order_not_text_order(spark):
    # 'F' < '10' once padded; as plain text 'F' would win.
    got = state(spark, [change(1, 2, "F", "old"), change(1, 4, "10", "new")])
    assert got[1] == ("new", "N")


def test_lower_case_hex_outranks_upper_case(spark):
    got = state(spark, [change(1, 4, "1A", "upper"), change(1, 4, "1a", "lower")])
    assert got[1][0] == "lower"


def test_null_sequence_ranks_first_and_null_id_is_one_group(spark):
    rows = [change(1, 4, "FFFF", "seq"), change(1, 4, None, "null-seq"), change(None, 2, "1", "a"), change(None, 2, "2", "b")]
    got = state(spark, rows)
    assert got[1][0] == "null-seq"
    assert got[None][0] == "b"


def test_delete_flag_and_revival(spark):
    got = state(spark, [change(1, 2, "1", "x"), change(1, 1, "2", "x"), change(2, 1, "1", "y"), change(2, 2, "2", "y")])
    assert got[1] == ("x", "Y")
    assert got[2] == ("y", "N")


def test_null_operation_is_not_a_delete(spark):
    assert state(spark, [change(1, None, "1", "x")])[1] == ("x", "N")


def test_redelivered_copies_and_row_order_do_not_matter(spark):
    rows = [change(1, 2, "1", "a"), change(1, 4, "2", "b"), change(1, 4, "2", "b"), change(2, 2, "5", "c")]
    assert state(spark, rows) == state(spark, list(reversed(rows)))


def test_longer_sequences_keep_their_first_32_characters(spark):
    long_a = "1" + "0" * 31 + "9"
    long_b = "1" + "0" * 31 + "1"
    got = state(spark, [change(1, 4, long_a, "a", arrived=1), change(1, 4, long_b, "b", arrived=2)])
    # Both cut to the same 32 characters: the later arrival breaks the tie.
    assert got[1][0] == "b"


def test_state_as_of_counts_what_had_arrived(spark):
    rows = [change(1, 2, "1", "early", arrived=10), change(1, 4, "2", "late", arrived=20)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert [r["policy_status"] for r in merge.state_as_of(df, 15).collect()] == ["early"]
    assert [r["policy_status"] for r in merge.state_as_of(df, 20).collect()] == ["late"]
