"""Streaming jobs restarted from their checkpoints equal their batch versions."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same, data_dir, spark_rows
from tidemark.functions import OPERATION, delete_flag
from tidemark.operators import merge
from tidemark.streaming.state_table import CurrentStateTable
from tidemark.streaming.versioned import VersionedTable
from tidemark.streaming.windows import change_window_counts, heartbeat_window_counts, run_complete_aggregate


def _land_in_two(spark, df, folder, start):
    """Land ``df`` as a stream source in two arrivals; restart the query after each."""
    first = F.pmod(F.xxhash64(*df.columns), F.lit(2)) == 0
    for part in (df.where(first), df.where(~first)):
        part.repartition(3).write.mode("append").parquet(folder)
        start(spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(folder))


def test_heartbeat_windows_survive_a_restart(spark, scratch):
    beats = spark.read.parquet(f"{data_dir()}/odd/heartbeat.parquet")
    counts = VersionedTable(spark, f"{scratch}/counts")
    _land_in_two(
        spark, beats, f"{scratch}/source",
        lambda s: run_complete_aggregate(heartbeat_window_counts(s), counts, f"{scratch}/ck"),
    )
    assert_same(spark_rows(counts.read()), spark_rows(heartbeat_window_counts(beats)), "heartbeat windows")


def test_change_counts_survive_a_restart(spark, scratch):
    changes = spark.read.parquet(f"{data_dir()}/odd/pa_policy.parquet")
    counts = VersionedTable(spark, f"{scratch}/counts")
    _land_in_two(
        spark, changes, f"{scratch}/source",
        lambda s: run_complete_aggregate(change_window_counts(s), counts, f"{scratch}/ck"),
    )
    assert_same(spark_rows(counts.read()), spark_rows(change_window_counts(changes)), "change counts")


def test_streamed_current_state_survives_a_restart(spark, scratch):
    claims = spark.read.parquet(f"{data_dir()}/odd/cl_claim.parquet")
    state = CurrentStateTable(spark, f"{scratch}/state")

    def run(stream):
        q = (stream.writeStream.foreachBatch(state.foreach_batch()).option("checkpointLocation", f"{scratch}/ck")
             .trigger(availableNow=True).start())
        q.awaitTermination()

    _land_in_two(spark, claims, f"{scratch}/source", run)
    # Different changes of a claim can tie in every ordering column; any one of them is its state, taken whole.
    place = F.rank().over(Window.partitionBy("id").orderBy(*merge.change_order(claims)))
    first = merge.strip_cdc_columns(claims.withColumn("place", place).where("place = 1").drop("place"))
    allowed = first.withColumn(merge.DELETE_FLAG, delete_flag(OPERATION))
    found = state.state()
    assert found.subtract(allowed.select(found.columns)).isEmpty()
    assert_same(spark_rows(found.select("id")), spark_rows(claims.select("id").distinct()), "one row per claim")
