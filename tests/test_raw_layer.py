"""The raw layer over its whole life: catalog, views across loads, rebuilding, and a landing area with no table list."""

import pytest
from pyspark.sql import functions as F

from tidemark.plans import gates
from tidemark.plans.ingest import load_all_raw_tables
from tidemark.plans.landing import ingest_landing_area
from tidemark.plans.publish import publish_merged_views, published_views
from tidemark.plans.raw_layer import RawLayer
from tidemark.sources.raw_tables import SchemaConflict, create_raw_table, read_raw_table, read_schema
from tidemark.streaming.loader import load_raw_table, rebuild_raw_table

CHANGE = "id bigint, gwcbi___operation int, gwcbi___seqval_hex string, name string"


def land(spark, rows, folder, schema=CHANGE):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def layer_of(spark, scratch):
    return RawLayer(spark, f"{scratch}/raw", f"raw_{scratch.rsplit('-', 1)[-1]}".replace("-", "_"))


def test_layer_lists_itself(spark, scratch):
    layer = layer_of(spark, scratch)
    assert layer.tables() == [] and layer.inventory().count() == 0
    schema = spark.createDataFrame([], CHANGE).schema
    assert layer.create("CL_Claim", schema, "2025-03-01 00:00:00") and layer.create("pa_policy", schema, "2025-03-02 00:00:00")
    land(spark, [(1, 2, "A", "x")], f"{scratch}/landing/cl_claim/s1")
    land(spark, [(1, 2, "A", "x", 5)], f"{scratch}/landing/PA_POLICY/s1", CHANGE + ", amount int")
    loads = load_all_raw_tables(spark, layer, f"{scratch}/landing", f"{scratch}/log", f"{scratch}/runs", as_of="2025-03-03 00:00:00")
    assert {(r["name"], r["state"], r["rows_loaded"]) for r in loads.collect()} == {
        ("CL_CLAIM_COPY_TASK", "SUCCEEDED", 1), ("PA_POLICY_COPY_TASK", "SUCCEEDED", 1)
    }
    other = RawLayer(spark.newSession(), f"{scratch}/raw", layer.database)
    seen = other.inventory().select("table_name", "row_count", F.date_format("last_ddl", "yyyy-MM-dd").alias("day")).collect()
    assert {tuple(r) for r in seen} == {("CL_CLAIM", 1, "2025-03-01"), ("PA_POLICY", 1, "2025-03-03")}


def test_view_follows_plain_loads(spark, scratch):
    """Rows, a wider type and a rebuilt table show without publishing again; a new column after it."""
    layer = layer_of(spark, scratch)
    landing, path, merged = f"{scratch}/landing", layer.path("t"), f"{layer.database}_views"
    layer.create("t", spark.createDataFrame([], CHANGE).schema, "2025-03-01 00:00:00")

    def publish(as_of):
        known = layer.catalog().unionByName(published_views(spark, merged.upper()), allowMissingColumns=True)
        return [r[0] for r in publish_merged_views(spark, known, layer, as_of, layer.database.upper(), merged.upper()).collect()]

    def seen():
        return sorted(tuple(r) for r in spark.table(f"{merged}.T").select("id", "gwcbi___operation", "name").collect())

    assert publish("2025-03-05 00:00:00") == ["T"]
    land(spark, [(1, 2, "A", "old")], f"{landing}/a")
    load_raw_table(spark, landing, path)
    assert seen() == [(1, 2, "old")]
    land(spark, [(1, 4, "B", "new", "x"), (2, 1 << 40, "A", "wide", "y")], f"{landing}/b", CHANGE.replace("operation int", "operation bigint") + ", more string")
    load_raw_table(spark, landing, path, as_of="2025-03-09 00:00:00")
    assert seen() == [(1, 4, "new"), (2, 1 << 40, "wide")]
    assert "more" not in spark.table(f"{merged}.T").columns
    assert publish("2025-03-09 12:00:00") == ["T"] and "more" in spark.table(f"{merged}.T").columns
    assert publish("2025-03-20 00:00:00") == []
    rebuild_raw_table(spark, landing, path, as_of="2025-03-21 00:00:00")
    land(spark, [(3, 2, "A", "late")], f"{landing}/c")
    load_raw_table(spark, landing, path)
    assert seen() == [(1, 4, "new"), (2, 1 << 40, "wide"), (3, 2, "late")]


def test_rebuild_switches_in_one_step(spark, scratch):
    landing, table = f"{scratch}/landing", f"{scratch}/raw/t"
    create_raw_table(spark, table, spark.createDataFrame([], CHANGE).schema)
    with pytest.raises(FileNotFoundError):
        land(spark, [], f"{scratch}/none/x")
        rebuild_raw_table(spark, f"{scratch}/none/y*", table)
    land(spark, [(1, 2, "A", "x"), (1, 2, "A", "x")], f"{landing}/a")
    load_raw_table(spark, landing, table)
    spark.createDataFrame([(9, 2, "A", "damage")], CHANGE).write.mode("append").parquet(f"{table}/_batch=7")
    land(spark, [("text", 2, "A", "bad")], f"{scratch}/bad/b", CHANGE.replace("id bigint", "id string"))
    land(spark, [(1, 2, "A", "good")], f"{scratch}/bad/a")
    with pytest.raises(SchemaConflict):
        rebuild_raw_table(spark, f"{scratch}/bad", table)
    assert read_raw_table(spark, table).count() == 3  # still the old rows
    for _ in range(2):
        assert rebuild_raw_table(spark, landing, table).rows_loaded == 2
        assert [r["name"] for r in read_raw_table(spark, table).collect()] == ["x", "x"]
    assert load_raw_table(spark, landing, table).rows_loaded == 0
    land(spark, [(2, 2, "A", "y")], f"{landing}/b")
    assert load_raw_table(spark, landing, table).rows_loaded == 1
    assert read_raw_table(spark, table).count() == 3


def test_files_of_many_shapes_load_under_one_schema(spark, scratch):
    """Numbers of two widths, other orders and cases of names and a missing column in one folder; a text column fails."""
    landing, table = f"{scratch}/landing", f"{scratch}/raw/t"
    create_raw_table(spark, table, spark.createDataFrame([], "id int").schema)
    for i in range(6):
        wide = "bigint" if i % 2 else "int"
        land(spark, [(i, "n")], f"{landing}/s", f"id {wide}, Note string" if i % 3 else f"ID {wide}, extra string")
    assert load_raw_table(spark, landing, table).rows_loaded == 6
    assert {f.name: f.dataType.simpleString() for f in read_schema(spark, table)} == {"id": "bigint", "note": "string", "extra": "string"}
    assert sorted((r["id"], r["note"]) for r in read_raw_table(spark, table).collect()) == [(i, "n" if i % 3 else None) for i in range(6)]
    land(spark, [("7", "n")], f"{landing}/s", "id string, note string")
    land(spark, [(8, "n")], f"{landing}/s", "id int, note string")
    with pytest.raises(SchemaConflict, match="id"):
        load_raw_table(spark, landing, table)
    assert read_raw_table(spark, table).count() == 6


def test_landing_area_without_table_list(spark, scratch):
    layer = layer_of(spark, scratch)
    landing, merged = f"{scratch}/landing", f"{layer.database}_views".upper()

    def arrive(counts, beat):
        entry = '"%s": {"totalProcessedRecordsCount": %d, "lastSuccessfulWriteTimestamp": 1, "schemaHistory": {}}'
        body = "{" + ", ".join(entry % c for c in counts.items()) + "}"
        spark.createDataFrame([(body,)], "value string").coalesce(1).write.mode("overwrite").text(f"{landing}/manifest.json")
        land(spark, [(beat, 2, "A", f"2025-03-{beat:02d} 10:00:00")], f"{landing}/heartbeat/s1", CHANGE.replace("name", "createtime"))

    def run(as_of):
        return {tuple(r) for r in ingest_landing_area(spark, landing, layer, f"{scratch}/history", merged, as_of=as_of).collect()}

    land(spark, [(1, 2, "A", "x"), (1, 4, "B", "y")], f"{landing}/PA_Policy/s1")
    arrive({"PA_Policy": 2, "heartbeat": 1}, 10)
    assert run("2025-03-10 10:05:00") == {("PA_POLICY", 2, 1, 4, 0), ("HEARTBEAT", 1, 1, 4, 0)}
    land(spark, [(2, 2, "A", "z", 1)], f"{landing}/PA_Policy/s2", CHANGE + ", amount int")
    land(spark, [(5, 2, "A", "new")], f"{landing}/cl_claim/s1")
    arrive({"pa_policy": 3, "heartbeat": 2, "cl_claim": 1}, 11)
    second = run("2025-03-11 10:05:00")
    assert second == {("PA_POLICY", 3, 2, 5, 0), ("HEARTBEAT", 2, 2, 4, 0), ("CL_CLAIM", 1, 1, 4, 0)}
    assert run("2025-03-11 10:06:00") == second
    with pytest.raises(gates.StaleFeed):
        run("2025-03-12 10:00:00")
    arrive({"pa_policy": 9, "heartbeat": 3, "cl_claim": 1}, 12)
    with pytest.raises(gates.GateFailed, match="PA_POLICY"):
        run("2025-03-12 10:05:00")
