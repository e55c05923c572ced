"""Compaction and purging of raw tables."""

import pytest
from pyspark.sql import functions as F

from tidemark.plans.publish import publish_merged_views, published_views
from tidemark.plans.raw_layer import RawLayer
from tidemark.plans.upkeep import compact_raw_table, data_files, purge_deleted, purged_keys
from tidemark.sources.raw_tables import create_raw_table, read_raw_table, read_state
from tidemark.streaming.loader import load_raw_table, rebuild_raw_table

CHANGE = "id bigint, gwcbi___operation int, gwcbi___seqval_hex string, gwcbi___payload_ts_ms bigint, name string"
DAY = 86_400_000


def land(spark, rows, folder, files=1):
    spark.createDataFrame(rows, CHANGE).repartition(files).write.mode("append").parquet(folder)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def table(spark, scratch):
    create_raw_table(spark, f"{scratch}/raw/t", spark.createDataFrame([], CHANGE).schema)
    return f"{scratch}/raw/t"


def test_compaction_keeps_rows_and_well_sized_files(spark, scratch, table):
    landing, target = f"{scratch}/landing", 40_000
    long_text = spark.range(1500).select("id", F.lit(2).alias("gwcbi___operation"), F.lit("A").alias("gwcbi___seqval_hex"), F.lit(1).cast("long").alias("gwcbi___payload_ts_ms"), F.sha2(F.col("id").cast("string"), 256).alias("name"))
    long_text.where("id < 700").coalesce(1).write.parquet(f"{landing}/well_sized")
    load_raw_table(spark, landing, table)
    right = {r["path"] for r in data_files(spark, table).where(f"length BETWEEN {target // 2} AND {2 * target}").collect()}
    assert len(right) == 1
    long_text.where("id >= 700").repartition(8).write.parquet(f"{landing}/small")
    land(spark, [(None, None, None, None, None), (1, 2, "A", 1, "copy"), (1, 2, "A", 1, "copy")], f"{landing}/odd", 3)
    load_raw_table(spark, landing, table)
    reader, before = read_raw_table(spark, table), rows_of(read_raw_table(spark, table))
    assert compact_raw_table(spark, table, target) > 4
    files = data_files(spark, table).collect()
    assert right < {r["path"] for r in files}
    assert sum(r["length"] < target / 2 for r in files) <= 1 and max(r["length"] for r in files) <= 2 * target
    assert rows_of(read_raw_table(spark, table)) == before == rows_of(reader)
    assert compact_raw_table(spark, table, target) == 0
    # Leftovers of a run that stopped before its switch: made up, and not to be seen.
    read_raw_table(spark, table).write.parquet(f"{read_state(spark, table).data}/_batch=-9999999999999999")
    assert rows_of(read_raw_table(spark, table)) == before
    land(spark, [(7, 2, "B", 1, "later")], f"{landing}/later")
    assert load_raw_table(spark, landing, table).rows_loaded == 1
    assert compact_raw_table(spark, table, 100 * target) > 1 and data_files(spark, table).count() == 1
    assert read_raw_table(spark, table).count() == len(before) + 1


def test_views_follow_compaction_and_purge(spark, scratch):
    layer = RawLayer(spark, f"{scratch}/raw", f"raw_{scratch.rsplit('-', 1)[-1]}")
    landing, merged = f"{scratch}/landing", f"{layer.database}_views".upper()
    layer.create("t", spark.createDataFrame([], CHANGE).schema, "2025-03-01 00:00:00")
    for rows in ([(1, 2, "A", 0, "x"), (1, 4, "B", 0, "y")], [(2, 1, "A", 0, "gone")]):
        land(spark, rows, landing)
        load_raw_table(spark, landing, layer.path("t"))
    known = layer.catalog().unionByName(published_views(spark, merged), allowMissingColumns=True)
    publish_merged_views(spark, known, layer, "2025-03-02 00:00:00", layer.database.upper(), merged)
    seen = lambda: sorted(r["name"] for r in spark.newSession().table(f"{merged}.t").collect())
    assert seen() == ["gone", "y"]
    assert compact_raw_table(spark, layer.path("t")) == 2 and seen() == ["gone", "y"]
    assert spark.table(f"{layer.database}.t").count() == 3
    land(spark, [(3, 2, "A", 0, "z")], landing)
    load_raw_table(spark, landing, layer.path("t"))
    assert seen() == ["gone", "y", "z"]
    assert purge_deleted(spark, layer.path("t"), "2025-03-02 00:00:00") == 1 and seen() == ["y", "z"]
    assert layer.catalog().select(F.date_format("last_ddl", "yyyy-MM-dd")).first()[0] == "2025-03-01"


def test_purge_forgets_old_deletes_only(spark, scratch, table):
    landing, old, recent = f"{scratch}/landing", 0, 20 * DAY
    keep = [
        (None, 1, "A", old, "no id"), (None, 1, "A", old, "no id"),
        (2, 1, "A", old, "deleted"), (2, 2, "B", old, "revived"),
        (3, 2, "9", old, "live"), (4, 1, "A", recent, "deleted lately"), (5, None, None, old, "newest without sequence"), (5, 1, "F", old, "x"),
    ]
    gone = [(1, 2, "9", old, "x"), (1, 1, "10", recent - 14 * DAY - 1, "x"), (6, 1, None, old, "x"), (6, 2, "FF", old, "x")]
    land(spark, keep + gone, f"{landing}/a", 3)
    load_raw_table(spark, landing, table)
    purge = lambda: purge_deleted(spark, table, "1970-01-21 00:00:00")
    assert purge() == 4 and purge() == 0
    assert rows_of(read_raw_table(spark, table)) == sorted(keep, key=repr)
    assert rows_of(purged_keys(spark, table)) == [(1, "10".zfill(32)), (6, "~")]
    assert read_state(spark, table).purged_rows == 4
    land(spark, [(1, 2, "9", old, "lands again"), (1, 2, "11", old, "anew")], f"{landing}/b")
    assert load_raw_table(spark, landing, table).rows_loaded == 2
    assert purge() == 1 and read_state(spark, table).purged_rows == 5
    want = sorted([*keep, (1, 2, "11", old, "anew")], key=repr)
    assert rows_of(read_raw_table(spark, table)) == want
    assert rebuild_raw_table(spark, landing, table).rows_loaded == 14
    assert purge() == 5 and rows_of(read_raw_table(spark, table)) == want


def test_batch_of_a_stopped_load_is_repeated_without_copies(spark, scratch, table):
    """The load noted the batch's files, but stopped before it noted the batch as done."""
    import os

    landing = f"{scratch}/landing"
    for i in range(3):
        land(spark, [(i, 2, "A", 0, "x"), (9, 1, "A", 0, "x")], landing, 2)
        load_raw_table(spark, landing, table)
    commits = f"{read_state(spark, table).checkpoint}/commits"
    for name in ("2", ".2.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    assert compact_raw_table(spark, table) == 4
    assert purge_deleted(spark, table, "2025-01-01 00:00:00") == 3
    load_raw_table(spark, landing, table)
    assert purge_deleted(spark, table, "2025-01-01 00:00:00") == 1
    assert sorted(r["id"] for r in read_raw_table(spark, table).collect()) == [0, 1, 2]
