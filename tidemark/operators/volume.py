"""Change-volume anomalies: hours whose volume departs from a learned baseline.

For each table the changes are counted per hour of arrival (connector time).
Hours inside the table's observed span with no change count as 0, so outages
show up as low-volume hours.  The baseline is learned per table and hour of
day from all days of the span: the median count and the median absolute
deviation (MAD).  An hour's robust score is

    score = (changes - median) / scale,  scale = max(1.4826 * MAD, sqrt(max(median, 1)))

The factor 1.4826 makes the MAD estimate a standard deviation under normal
noise; the square-root floor (Poisson noise) keeps a perfectly regular series
from flagging every small wobble.  Hours with ``|score| > threshold`` are
anomalies (3.5 is the usual cut-off for modified z-scores).

Scale: the raw changes are reduced by one partial-then-final aggregation to
one row per table and hour, so everything after that works on a table sized
by the time span (hours), not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import epoch_ms_to_utc

HOUR_MS = 3_600_000
MAD_TO_SIGMA = 1.4826


def hourly_counts(tables: dict[str, DataFrame], time_col: str = "gwcbi___connector_ts_ms") -> DataFrame:
    """Changes per table and hour index (epoch hours), NULL times left out."""
    frames = [
        df.where(F.col(time_col).isNotNull())
        .groupBy(F.floor(F.col(time_col) / HOUR_MS).alias("hour"))
        .agg(F.count(F.lit(1)).alias("changes"))
        .select(F.lit(name).alias("table_name"), "hour", "changes")
        for name, df in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def complete_hours(counts: DataFrame) -> DataFrame:
    """Every hour between each table's first and last busy hour, 0 where idle."""
    span = counts.groupBy("table_name").agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    hours = span.select("table_name", F.explode(F.sequence("lo", "hi")).alias("hour"))
    return hours.join(counts, ["table_name", "hour"], "left").select(
        "table_name", "hour", F.coalesce("changes", F.lit(0)).cast("bigint").alias("changes")
    )


def volume_anomalies(tables: dict[str, DataFrame], threshold: float = 3.5) -> DataFrame:
    """Every table-hour with its baseline, score and anomaly flag."""
    series = complete_hours(hourly_counts(tables)).withColumn("hour_of_day", F.pmod(F.col("hour"), F.lit(24)))
    # Both baselines are aggregates over the same window partition, so they
    # share one shuffle and need no join back.
    w = Window.partitionBy("table_name", "hour_of_day")
    with_median = series.withColumn("baseline", F.percentile("changes", 0.5).over(w))
    scored = with_median.withColumn(
        "mad", F.percentile(F.abs(F.col("changes") - F.col("baseline")), 0.5).over(w)
    ).withColumn(
        "scale", F.greatest(F.col("mad") * MAD_TO_SIGMA, F.sqrt(F.greatest(F.col("baseline"), F.lit(1.0))))
    )
    score = (F.col("changes") - F.col("baseline")) / F.col("scale")
    return scored.select(
        "table_name",
        epoch_ms_to_utc(F.col("hour") * HOUR_MS).alias("hour_start"),
        "changes",
        F.col("baseline").alias("baseline_changes"),
        F.col("scale").alias("baseline_scale"),
        score.alias("score"),
        (F.abs(score) > threshold).alias("is_anomaly"),
        F.when(score > threshold, "HIGH").when(score < -threshold, "LOW").alias("direction"),
    )


def change_volume_anomalies(tables: dict[str, DataFrame], threshold: float = 3.5) -> DataFrame:
    """Only the anomalous table-hours."""
    return volume_anomalies(tables, threshold).where("is_anomaly").drop("is_anomaly")
