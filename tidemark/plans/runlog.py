"""The shared run log: one JSON event per step start, appended, never rewritten."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import ntz_literal
from tidemark.operators.runs import log_events


def _now() -> str:
    return datetime.now(timezone.utc).replace(tzinfo=None).strftime("%Y-%m-%d %H:%M:%S.%f")


def append_run_log(
    spark: SparkSession,
    log_path: str,
    step: str,
    env: str,
    as_of: str | datetime | None = None,
    status: str | None = None,
) -> DataFrame:
    """Append one event ``{"SP_NAME": step, "ENV": env[, "STATUS": status]}`` at ``as_of``.

    The log is an append-only Parquet folder (``log_info`` string,
    ``event_timestamp`` timestamp_ntz); earlier files are never touched.
    Returns the appended event read back: ``sp_name, env, status,
    event_timestamp``.
    """
    when = ntz_literal(as_of if as_of is not None else _now())
    fields = [F.lit(step).alias("SP_NAME"), F.lit(env).alias("ENV")]
    if status is not None:
        fields.append(F.lit(status).alias("STATUS"))
    event = spark.range(1).select(F.to_json(F.struct(*fields)).alias("log_info"), when.alias("event_timestamp"))
    event.coalesce(1).write.mode("append").parquet(log_path)
    stored = spark.read.parquet(log_path)
    text = event.first()["log_info"]
    appended = stored.where((F.col("log_info") == F.lit(text)) & (F.col("event_timestamp") == when)).limit(1)
    return log_events(appended).select("sp_name", "env", "status", "event_timestamp")
