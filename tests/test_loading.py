"""Raw-table loading: each file once, by column name, across restarts."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from compare import spark_rows
from tidemark.plans import ingest
from tidemark.plans.raw_layer import RawLayer
from tidemark.sources.listing import list_landing_area
from tidemark.sources.raw_tables import SchemaConflict, create_raw_table, fold_schema, read_raw_table
from tidemark.streaming.loader import load_raw_table

SCHEMA = "id bigint, op int, note string"


def _land(spark, rows, folder, schema=SCHEMA):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_fold_schema_adds_widens_and_rejects():
    stored = T.StructType([T.StructField("id", T.LongType()), T.StructField("n", T.IntegerType())])
    landed = T.StructType([T.StructField("ID", T.IntegerType()), T.StructField("n", T.LongType()), T.StructField("x", T.StringType())])
    folded = fold_schema(stored, landed)
    assert [(f.name, f.dataType) for f in folded.fields] == [("id", T.LongType()), ("n", T.LongType()), ("x", T.StringType())]
    with pytest.raises(SchemaConflict):
        fold_schema(stored, T.StructType([T.StructField("id", T.StringType())]))


def test_each_file_loads_once_across_runs(spark, scratch):
    landing, table, ck = f"{scratch}/landing", f"{scratch}/raw", f"{scratch}/ck"
    create_raw_table(spark, table, spark.createDataFrame([], SCHEMA).schema)
    _land(spark, [(1, 2, "a"), (1, 2, "a")], f"{landing}/s1")  # a redelivered copy stays
    first = load_raw_table(spark, landing, table, ck)
    assert first.rows_loaded == 2
    # Upper-case names in another order, a new column, and a file that is not Parquet.
    _land(spark, [("b", 4, 2, "extra")], f"{landing}/s2", "NOTE string, OP int, ID bigint, added string")
    spark.createDataFrame([("junk",)], "value string").write.text(f"{landing}/junk")
    second = load_raw_table(spark, landing, table, ck)
    assert second.rows_loaded == 1 and second.schema_changed
    assert load_raw_table(spark, landing, table, ck).rows_loaded == 0
    got = read_raw_table(spark, table)
    assert got.columns == ["id", "op", "note", "added"]
    assert sorted(spark_rows(got).elements(), key=str) == sorted(
        [(1, 2, "a", None), (1, 2, "a", None), (2, 4, "b", "extra")], key=str
    )


def test_type_conflict_fails_before_writing(spark, scratch):
    landing, table, ck = f"{scratch}/landing", f"{scratch}/raw", f"{scratch}/ck"
    create_raw_table(spark, table, spark.createDataFrame([], SCHEMA).schema)
    _land(spark, [(1, 2, "a")], f"{landing}/s1")
    load_raw_table(spark, landing, table, ck)
    _land(spark, [("not a number", 2, "b")], f"{landing}/s2", "id string, op int, note string")
    with pytest.raises(SchemaConflict):
        load_raw_table(spark, landing, table, ck)
    assert read_raw_table(spark, table).count() == 1


def _manifest(spark, body):
    return spark.createDataFrame([(1, "2025-03-01 00:00:00", body)], "manifest_id int, written_at string, body string").select(
        "manifest_id", F.col("written_at").cast("timestamp").alias("written_at"), "body"
    )


def _catalog(spark):
    return spark.createDataFrame(
        [("DB", "FEED_PA_RAW", "PA_POLICY", "BASE TABLE", "NO")],
        "table_catalog string, table_schema string, table_name string, table_type string, is_temporary string",
    ).select("*", F.current_timestamp().alias("created"), F.current_timestamp().alias("last_ddl"))


def test_onboarding_creates_once_and_names_a_table_without_data(spark, scratch):
    # Manifest entries and landed files made up for this test.
    landing = f"{scratch}/landing"
    entry = '{"lastSuccessfulWriteTimestamp": "1", "totalProcessedRecordsCount": 1, "schemaHistory": {"s1": "1"}}'
    body = "{" + f'"pa_policy": {entry}, "bi_invoice": {entry}' + "}"
    spark.createDataFrame([(1, "x")], "ID bigint, Amount string").coalesce(1).write.parquet(f"{landing}/BI_Invoice/s1/1")
    listing = list_landing_area(spark, landing)
    layer = RawLayer(spark, f"{scratch}/raw")
    created = ingest.onboard_new_tables(spark, _manifest(spark, body), _catalog(spark), listing, landing, layer)
    assert [r[0] for r in created.collect()] == ["bi_invoice"]
    assert [f.name for f in layer.schema("bi_invoice").fields] == ["id", "amount"]
    again = ingest.onboard_new_tables(spark, _manifest(spark, body), _catalog(spark), listing, landing, layer)
    assert again.count() == 0
    body2 = "{" + f'"bi_payment": {entry}' + "}"
    with pytest.raises(ingest.MissingDataFile, match="BI_PAYMENT"):
        ingest.onboard_new_tables(spark, _manifest(spark, body2), _catalog(spark), listing, landing, layer)


def test_load_all_continues_past_a_failed_table_and_reloads_listed_tasks(spark, scratch):
    layer = RawLayer(spark, f"{scratch}/raw")
    landings = {"good": f"{scratch}/landing/good", "bad": f"{scratch}/landing/bad"}
    for name in landings:
        create_raw_table(spark, layer.path(name), spark.createDataFrame([], SCHEMA).schema)
    _land(spark, [(1, 2, "a"), (2, 2, "b")], f"{landings['good']}/s1")
    _land(spark, [("text id", 2, "c")], f"{landings['bad']}/s1", "id string, op int, note string")
    log, history = f"{scratch}/run_log", f"{scratch}/task_runs"
    spark.createDataFrame([], "log_info string, event_timestamp timestamp_ntz").write.parquet(log)
    first = {r["name"]: r for r in ingest.load_all_raw_tables(spark, layer, landings, log, history).collect()}
    assert first["GOOD_COPY_TASK"]["state"] == "SUCCEEDED" and first["GOOD_COPY_TASK"]["rows_loaded"] == 2
    assert first["BAD_COPY_TASK"]["state"] == "FAILED"
    assert first["BAD_COPY_TASK"]["error_code"] == ingest.SCHEMA_CONFLICT_ERROR
    again = ingest.load_all_raw_tables(spark, layer, landings, log, history, tasks=["GOOD_COPY_TASK"]).collect()
    assert [(r["name"], r["rows_loaded"]) for r in again] == [("GOOD_COPY_TASK", 0)]
    assert spark.read.parquet(history).count() == 3
    starts = spark.read.parquet(log).where(F.col("log_info").contains("LOAD_ALL_RAW")).count()
    assert starts == 2


def test_back_dated_file_still_loads(spark, scratch):
    import glob
    import os

    landing, table, ck = f"{scratch}/landing", f"{scratch}/raw", f"{scratch}/ck"
    create_raw_table(spark, table, spark.createDataFrame([], SCHEMA).schema)
    _land(spark, [(1, 2, "new")], f"{landing}/a")
    assert load_raw_table(spark, landing, table, ck).rows_loaded == 1
    _land(spark, [(2, 2, "old")], f"{landing}/b")
    for path in glob.glob(f"{landing}/b/*"):
        os.utime(path, (1_000_000_000, 1_000_000_000))  # modified in 2001, long before file a
    assert load_raw_table(spark, landing, table, ck).rows_loaded == 1
    assert read_raw_table(spark, table).count() == 2


def test_new_checkpoint_never_overwrites_earlier_batches(spark, scratch):
    landing, table = f"{scratch}/landing", f"{scratch}/raw"
    create_raw_table(spark, table, spark.createDataFrame([], SCHEMA).schema)
    _land(spark, [(1, 2, "a")], f"{landing}/a")
    load_raw_table(spark, landing, table, f"{scratch}/ck")
    with pytest.raises(ValueError, match="no checkpoint"):
        load_raw_table(spark, landing, table, f"{scratch}/other")
    assert read_raw_table(spark, table).count() == 1


def test_batch_replayed_after_a_crash_is_not_duplicated(spark, scratch):
    import os

    landing, table, ck = f"{scratch}/landing", f"{scratch}/raw", f"{scratch}/ck"
    create_raw_table(spark, table, spark.createDataFrame([], SCHEMA).schema)
    _land(spark, [(1, 2, "a"), (2, 4, "b")], f"{landing}/a")
    load_raw_table(spark, landing, table, ck)
    # Undo the checkpoint's commit of batch 0, as a crash after the write would leave it.
    os.remove(f"{ck}/commits/0")
    if os.path.exists(f"{ck}/commits/.0.crc"):
        os.remove(f"{ck}/commits/.0.crc")
    load_raw_table(spark, landing, table, ck)
    assert read_raw_table(spark, table).count() == 2


def test_listing_is_relative_however_the_root_is_spelt(spark, scratch):
    _land(spark, [(1, 2, "a")], f"{scratch}/landing/t/s1")
    for root in (f"{scratch}/landing", f"file:{scratch}/landing/", f"file://{scratch}/landing"):
        paths = [r["relative_path"] for r in list_landing_area(spark, root).collect()]
        assert len(paths) == 1 and paths[0].startswith("t/s1/part-")
