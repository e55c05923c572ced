"""The whole ingestion of a landing area, with nothing to configure for each table.

One run creates the raw tables that the manifest lists and the layer lacks, loads all tables of the layer, compares their
counts with the manifest's and publishes their merged views.  It finds its work in storage: the landing area says
what exists, the layer what is done.  So it can be run again at any time, after a failure too.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import audit
from tidemark.plans import gates, ingest, publish
from tidemark.plans.raw_layer import RawLayer
from tidemark.sources.listing import list_landing_area
from tidemark.sources.manifest import read_manifest
from tidemark.sources.raw_tables import utc_text

HEARTBEAT = "heartbeat"


def ingest_landing_area(
    spark: SparkSession,
    landing: str,
    layer: RawLayer,
    history: str,
    merged_schema: str = "FEED_PA_MERGED",
    env: str = "PROD",
    as_of: datetime | str | None = None,
    heartbeat_minutes: int = 20,
) -> DataFrame:
    """Create, load, audit and publish everything that has landed; returns :func:`layer_report`.

    ``landing`` holds ``manifest.json`` and a folder for each table.  Below ``history`` the job keeps ``run_log``,
    ``task_runs`` and ``audit_history``.  ``as_of`` is the job's clock (UTC, default now).  A failed load, a stale
    heartbeat (:class:`~tidemark.plans.gates.StaleFeed`) and counts that fall short
    (:class:`~tidemark.plans.gates.GateFailed`) end the job; what was done before stays done.
    """
    as_of = utc_text(as_of)
    manifest = read_manifest(spark, f"{landing.rstrip('/')}/manifest.json")
    ingest.onboard_new_tables(spark, manifest, layer.catalog(), list_landing_area(spark, landing), landing, layer, raw_schema=layer.database.upper(), as_of=as_of)
    loads = ingest.load_all_raw_tables(
        spark, layer, landing, f"{history}/run_log", f"{history}/task_runs", env, as_of=as_of, raw_schema=layer.database.upper()
    )
    failed = loads.where("state = 'FAILED'")
    if not failed.isEmpty():
        raise gates.GateFailed("loads failed: " + ", ".join(r["name"] for r in failed.orderBy("name").collect()), failed)
    raw = {t.upper(): layer.read(t) for t in layer.tables()}
    gates.audit_raw_counts(spark, layer.read(HEARTBEAT), manifest, raw, f"{history}/audit_history", as_of, heartbeat_minutes)
    known = layer.catalog().unionByName(publish.published_views(spark, merged_schema), allowMissingColumns=True)
    publish.publish_merged_views(spark, known, layer, as_of, layer.database.upper(), merged_schema)
    return layer_report(spark, layer, f"{history}/audit_history", merged_schema)


def layer_report(spark: SparkSession, layer: RawLayer, audit_history: str, merged_schema: str = "FEED_PA_MERGED") -> DataFrame:
    """Per raw table: its rows, the rows and columns of its merged view, and its newest difference from the manifest."""
    counted = None
    for name in layer.tables():
        view = spark.table(f"`{merged_schema.lower()}`.`{name.upper()}`")
        rows = layer.read(name).agg(F.count(F.lit(1)).alias("raw_rows")).crossJoin(view.agg(F.count(F.lit(1)).alias("view_rows")))
        rows = rows.select(F.lit(name.upper()).alias("table_name"), "raw_rows", "view_rows", F.lit(len(view.columns)).alias("view_columns"))
        counted = rows if counted is None else counted.unionByName(rows)
    newest = audit.latest_audit(spark.read.parquet(audit_history)).select(F.col("cda_raw_table_name").alias("table_name"), "audit_diff")
    return counted.join(newest, "table_name", "left")
