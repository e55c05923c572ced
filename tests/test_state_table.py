"""A stored current-state table equals the batch current state for any split."""

from pyspark.sql import functions as F

from compare import assert_same, data_dir, spark_rows
from tidemark.operators import merge
from tidemark.streaming.state_table import CurrentStateTable


def _policies(spark):
    return spark.read.parquet(f"{data_dir()}/odd/pa_policy.parquet")


def test_any_batch_split_gives_the_batch_state(spark, scratch):
    changes = _policies(spark)
    want = spark_rows(merge.current_state(changes))
    for parts in (2, 5):
        table = CurrentStateTable(spark, f"{scratch}/state-{parts}")
        bucket = F.pmod(F.xxhash64("gwcbi___lsn", "gwcbi___tx_id"), F.lit(parts))
        for i in range(parts):
            table.merge(changes.where(bucket == i), f"part-{i}")
        assert_same(spark_rows(table.state()), want, f"{parts} batches")


def test_replayed_batch_changes_nothing(spark, scratch):
    changes = _policies(spark)
    table = CurrentStateTable(spark, f"{scratch}/state")
    assert table.merge(changes, "all")
    before = spark_rows(table.state())
    assert not table.merge(changes, "all")
    assert spark_rows(table.state()) == before


def test_rows_replayed_under_a_new_key_change_nothing_and_a_new_reader_agrees(spark, scratch):
    changes = _policies(spark)
    table = CurrentStateTable(spark, f"{scratch}/state", compact_after=2)
    for i in range(5):  # the fourth merge writes the whole state
        assert table.merge(changes, f"copy-{i}")
    want = spark_rows(merge.current_state(changes))
    assert_same(spark_rows(table.state()), want, "same writer")
    again = CurrentStateTable(spark, f"{scratch}/state")
    assert again.has_batch("copy-0") and not again.merge(changes, "copy-0")
    assert_same(spark_rows(again.state()), want, "new reader")


def test_older_change_never_replaces_newer(spark, scratch):
    changes = _policies(spark)
    newest = merge.latest_change_per_key(changes)
    table = CurrentStateTable(spark, f"{scratch}/state")
    table.merge(newest, "newest")
    table.merge(changes, "everything-again-late")
    assert_same(spark_rows(table.state()), spark_rows(merge.current_state(changes)), "late older changes")
