"""Continuously maintained windowed counts over change feeds read as streams.

The counts are a streaming aggregation: Spark keeps one running count per
window (and group) in its checkpointed state store, combining rows map-side
before the shuffle.  No watermark is set, because late changes, even days
late, must still count in their window; the state therefore holds one entry
per window ever seen, which grows with the time span, not with the data.

Each micro-batch emits the complete result, which replaces the stored table
as one atomic version, so a restart from the checkpoint never double counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions import OPERATION, epoch_ms_to_utc
from tidemark.streaming.versioned import VersionedTable


def heartbeat_window_counts(beats: DataFrame, minutes: int = 5) -> DataFrame:
    """Beats per ``minutes``-long window of beat time, aligned to the hour."""
    w = F.window("createtime", f"{minutes} minutes")
    return (
        beats.where(F.col("createtime").isNotNull())
        .groupBy(w.alias("w"))
        .agg(F.count(F.lit(1)).alias("beats"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "beats")
    )


def change_window_counts(changes: DataFrame, window: str = "1 hour") -> DataFrame:
    """Changes per window of source time and operation (NULL is a group)."""
    w = F.window(epoch_ms_to_utc("gwcbi___payload_ts_ms"), window)
    return (
        changes.groupBy(w.alias("w"), F.col(OPERATION))
        .agg(F.count(F.lit(1)).alias("changes"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), OPERATION, "changes")
    )


def run_complete_aggregate(
    aggregate: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Run a streaming aggregate, storing each complete result as a version.

    With ``interval=None`` the query processes what is available and stops.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        key = f"epoch-{batch_id}"
        if not table.has_batch(key):
            table.commit(batch, key)

    writer = aggregate.writeStream.outputMode("complete").foreachBatch(store).option("checkpointLocation", checkpoint)
    if interval is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=interval).start()


def read_counts(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest stored result of a windowed count."""
    return VersionedTable(spark, path).read()
