"""How landing, loading and the heartbeat relate in time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import first_segment, ntz_literal, utc_wall_clock
from tidemark.operators.audit import heartbeat_gaps
from tidemark.operators.ordering import asof_marker
from tidemark.operators.runs import run_starts, task_name
from tidemark.sources.listing import data_files


def minutes_between(start: str, end: str) -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(60_000_000.0)


def next_event(rows: DataFrame, key: str, at: str, events: DataFrame, out_col: str) -> DataFrame:
    """Add ``out_col``: the first time in ``events`` (``key`` and ``at``) at or after the row's, for the same key.

    Rows and events meet inside hours, so a key with very many rows is spread over tasks; where an hour has no event
    left, the first one of the key's later hours counts, of which a summary has one row each.
    """
    hour = F.date_trunc("hour", F.col(at))
    both = rows.withColumn("is_event", F.lit(False)).unionByName(events.select(key, at).distinct().withColumn("is_event", F.lit(True)), allowMissingColumns=True)
    both = both.withColumn("hour", hour).withColumn("event", F.when(F.col("is_event"), F.col(at)))
    ahead = Window.partitionBy(key, "hour").orderBy(at).rangeBetween(Window.currentRow, Window.unboundedFollowing)
    later = Window.partitionBy(key).orderBy("hour").rowsBetween(1, Window.unboundedFollowing)
    hours = both.groupBy(key, "hour").agg(F.min("event").alias("first")).select(key, "hour", F.min("first").over(later).alias("later"))
    found = both.withColumn("ahead", F.min("event").over(ahead)).where("NOT is_event").join(hours, [key, "hour"])
    return found.select(*rows.columns, F.coalesce("ahead", "later").alias(out_col))


def landing_to_load_delay(listing: DataFrame, task_runs: DataFrame) -> DataFrame:
    """How long data files waited for the next successful load of their table, by table and UTC day of landing, in minutes."""
    table = first_segment("relative_path")
    files = data_files(listing).select(table.alias("table_name"), F.concat(F.upper(table), F.lit(task_name(""))).alias("name"), F.col("last_modified").alias("at"))
    loads = task_runs.where("state = 'SUCCEEDED' AND query_start_time IS NOT NULL").select("name", F.col("query_start_time").alias("at"))
    waited = next_event(files, "name", "at", loads, "loaded_at")
    # Both are instants, so their distance doesn't depend on the session's time zone.
    waited = waited.withColumn("delay", (F.unix_micros("loaded_at") - F.unix_micros("at")) / F.lit(60_000_000.0))
    return waited.groupBy("table_name", F.to_date(utc_wall_clock("at")).alias("landing_day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("loaded_at").isNull()).alias("waiting_files"),
        F.avg("delay").alias("avg_delay_min"),
        F.max("delay").alias("max_delay_min"),
    )


def heartbeat_outages(heartbeat: DataFrame, as_of: datetime | str, limit_minutes: float = 20) -> DataFrame:
    """Gaps between beats up to ``as_of``, and the time since the newest one, where longer than ``limit_minutes``."""
    beats = heartbeat.where(F.col("createtime") <= ntz_literal(as_of))
    gaps = heartbeat_gaps(beats, limit_minutes).toDF("outage_start", "outage_end", "outage_minutes")
    silent = beats.agg(F.max("createtime").alias("outage_start")).withColumn("outage_end", ntz_literal(as_of))
    silent = silent.withColumn("outage_minutes", minutes_between("outage_start", "outage_end"))
    return gaps.unionByName(silent.where(F.col("outage_minutes") > float(limit_minutes)))


def heartbeat_outage_report(
    heartbeat: DataFrame, run_log: DataFrame, task_runs: DataFrame, as_of: datetime | str, database: str, schema: str, limit_minutes: float = 20
) -> DataFrame:
    """Outages with the load runs that were at work meanwhile: if one of them succeeded, only the feed had stopped.

    Outages and attempts are cut into hours and meet where they share one, so not every attempt meets every outage.
    """
    outages = heartbeat_outages(heartbeat, as_of, limit_minutes)
    starts = run_starts(run_log).select(F.col("event_timestamp").alias("since"))
    attempts = task_runs.where((F.col("database_name") == database) & (F.col("schema_name") == schema))
    owned = asof_marker(attempts, utc_wall_clock("scheduled_time"), starts, "since", "day", "since").where("since IS NOT NULL AND query_start_time IS NOT NULL")
    started = utc_wall_clock("query_start_time")
    worked = owned.select("since", (F.col("state") == "SUCCEEDED").alias("succeeded"), started.alias("start"), F.coalesce(utc_wall_clock("completed_time"), started).alias("end"))

    def by_hour(df: DataFrame, start: str, end: str) -> DataFrame:
        whole = lambda c: F.date_trunc("hour", F.col(c)).cast("timestamp_ntz")
        return df.withColumn("hour", F.explode(F.sequence(whole(start), F.greatest(whole(start), whole(end)), F.expr("INTERVAL 1 HOUR"))))

    met = by_hour(outages, "outage_start", "outage_end").join(by_hour(worked, "start", "end"), "hour").where("start <= outage_end AND end >= outage_start")
    runs = met.groupBy("outage_start").agg(
        F.count_distinct("since").alias("load_runs"), F.count_distinct(F.when(F.col("succeeded"), F.col("since"))).alias("succeeded_runs")
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("load_runs", "succeeded_runs")]
    report = outages.join(runs, "outage_start", "left").select("outage_start", "outage_end", "outage_minutes", *counts)
    return report.withColumn("cause", F.when(F.col("succeeded_runs") > 0, "FEED_STOP").otherwise("LOAD_STOP"))
