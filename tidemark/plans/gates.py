"""Jobs that gate the pipeline: the raw-count audit and the load-run monitor.

Both end in failure when the feed needs attention, after writing what they
must write, so a scheduler sees the failure and the history keeps the
evidence.  Each failure carries the rows that caused it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import audit, runs
from tidemark.plans.runlog import append_run_log
from tidemark.sources import manifest as manifest_src
from tidemark.sources.catalog import raw_row_counts


class StaleFeed(RuntimeError):
    """The heartbeat is older than allowed; nothing was written."""


class GateFailed(RuntimeError):
    """A gate found a problem; ``rows`` holds the job's result rows."""

    def __init__(self, message: str, rows: DataFrame):
        super().__init__(message)
        self.rows = rows


def audit_raw_counts(
    spark: SparkSession,
    heartbeat: DataFrame,
    manifest_documents: DataFrame,
    raw_tables: dict[str, DataFrame],
    history_path: str,
    as_of: datetime | str,
    limit_minutes: int = 20,
    threshold: float = 0,
    k: int = 3,
) -> DataFrame:
    """Check freshness, append the manifest-versus-raw counts, report shortfalls.

    ``raw_tables`` maps upper-case raw table names to their rows; the counts
    are one aggregate per table.  Raises :class:`StaleFeed` (writing nothing)
    when the heartbeat is stale, and :class:`GateFailed` after the append when
    any table falls short by more than ``threshold`` percent.  Otherwise
    returns the (empty) violations.
    """
    fresh = audit.heartbeat_freshness(heartbeat, as_of, limit_minutes).first()
    if fresh["is_stale"]:
        raise StaleFeed(f"heartbeat is stale: last updated {fresh['last_updated_mins']} minutes before {as_of}")
    entries = manifest_src.newest_entries(spark, manifest_documents)
    rows = audit.reconcile_counts(entries, raw_row_counts(raw_tables), as_of)
    # The history keeps the schema versions as JSON text.
    rows = rows.withColumn("schemahistory", F.to_json("schemahistory"))
    rows.write.mode("append").parquet(history_path)
    violations = audit.audit_violations(spark.read.parquet(history_path), threshold)
    summary = audit.audit_summary(violations, k).first()
    if not summary["balanced"]:
        # Materialise the few violation rows so the failure reports what was seen.
        found = spark.createDataFrame(violations.collect(), violations.schema)
        raise GateFailed(
            f"raw counts fall short of the manifest in {summary['n_tables']} tables:\n{summary['top_tables']}", found
        )
    return violations


def monitor_load_run(
    spark: SparkSession,
    run_log_path: str,
    task_runs: Callable[[], DataFrame],
    catalog: DataFrame,
    as_of: datetime | str | None = None,
    env: str = "PROD",
    reload: Callable[[list[str]], object] | None = None,
    database: str = "FEEDDB",
    raw_schema: str = "FEED_PA_RAW",
    retry_codes: Sequence[str] = runs.RETRY_CODES,
    polls: int = 1,
    poll_seconds: float = 300,
) -> DataFrame:
    """Judge the latest load run; reload retryable tasks; fail on a bad run.

    Appends ``{"SP_NAME": "MONITOR_LOAD", "ENV": env, "STATUS": "STARTED"}`` to
    the run log first.  ``task_runs`` returns the current task history (it is
    re-read at every poll).  While the verdict is RUNNING or RETRY and polls
    remain, it waits ``poll_seconds`` and judges again; retryable tasks are
    handed to ``reload`` once.  Raises :class:`GateFailed` with the one-row
    verdict when it is FAILED or LONG_RUNNING.
    """
    append_run_log(spark, run_log_path, runs.MONITOR_STEP, env, as_of, status="STARTED")
    reloaded = False
    # A reload logs a new run start, but the run being judged stays the same.
    started = runs.last_run_start(spark.read.parquet(run_log_path), as_of if as_of is not None else datetime.now(timezone.utc).replace(tzinfo=None))
    since = spark.createDataFrame(started.collect(), started.schema)
    for poll in range(max(polls, 1)):
        judged = runs.monitor_run(
            spark.read.parquet(run_log_path), task_runs(), catalog,
            as_of if as_of is not None else datetime.now(timezone.utc).replace(tzinfo=None),
            database, raw_schema, retry_codes, since,
        )
        row = judged.first()
        if row["retry_tasks"] and reload is not None and not reloaded:
            reload(list(row["retry_tasks"]))
            reloaded = True
        if row["verdict"] not in ("RUNNING", "RETRY") or poll == polls - 1:
            break
        time.sleep(poll_seconds)
    result = spark.createDataFrame([row], judged.schema)
    if row["verdict"] in ("FAILED", "LONG_RUNNING"):
        detail = f" (failed task {row['failed_task']})" if row["failed_task"] else ""
        raise GateFailed(f"load run started {row['since']} is {row['verdict']}{detail}", result)
    return result
