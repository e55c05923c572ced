"""Load-run analysis over the run log and the load-task history.

A load run starts with a ``LOAD_ALL_RAW`` event in the run log.  Each raw table
has a load task named ``<TABLE>_COPY_TASK``; the task history has one row per
attempt.  The newest attempt of each task since the run started decides the
run's verdict, checked in this order:

1. ``NOT_STARTED`` - no attempt;
2. ``FAILED`` - an attempt failed with a code that is not retryable (or NULL);
3. ``LONG_RUNNING`` - rule 4 or 5 holds and more than 20 minutes have passed;
4. ``RETRY`` - an attempt failed with a retryable code;
5. ``RUNNING`` - an attempt is executing, or fewer tables were attempted than
   the catalog expects;
6. ``SUCCEEDED``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import ntz_literal, utc_instant_literal, utc_wall_clock
from tidemark.operators.ordering import asof_marker
from tidemark.operators.topn import keep_first

LOAD_ALL_STEP = "LOAD_ALL_RAW"
MONITOR_STEP = "MONITOR_LOAD"
HEARTBEAT_TASK = "HEARTBEAT_COPY_TASK"
TASK_SUFFIX = "_COPY_TASK"
FAILED_STATES = ("FAILED", "FAILED_AND_AUTO_SUSPENDED")
RETRY_CODES = ("110000",)
LONG_RUNNING_MINUTES = 20
ATTEMPT_COLUMNS = ("name", "state", "error_code", "error_message", "query_start_time", "completed_time")


def task_name(table: str) -> str:
    """The load task of a raw table: its upper-cased name plus ``_COPY_TASK``."""
    return table.upper() + TASK_SUFFIX


def log_events(run_log: DataFrame) -> DataFrame:
    """Run-log rows whose ``log_info`` is a JSON object, with its fields.

    Key case matters ('sp_name' is not 'SP_NAME'); invalid JSON is skipped.
    """
    v = F.expr("try_parse_json(log_info)")
    return (
        run_log.select(
            v.alias("__v"),
            "event_timestamp",
        )
        .where(F.col("__v").isNotNull() & F.expr("schema_of_variant(__v) LIKE 'OBJECT%'"))
        .select(
            F.expr("try_variant_get(__v, '$.SP_NAME', 'string')").alias("sp_name"),
            F.expr("try_variant_get(__v, '$.ENV', 'string')").alias("env"),
            F.expr("try_variant_get(__v, '$.STATUS', 'string')").alias("status"),
            "event_timestamp",
        )
    )


def run_starts(run_log: DataFrame, step: str = LOAD_ALL_STEP) -> DataFrame:
    """Distinct start times of runs of ``step``."""
    return log_events(run_log).where(F.col("sp_name") == step).select("event_timestamp").distinct()


def last_run_start(run_log: DataFrame, as_of: datetime | str, step: str = LOAD_ALL_STEP) -> DataFrame:
    """One row: the newest ``step`` event at or before ``as_of`` (NULL if none)."""
    return (
        log_events(run_log)
        .where((F.col("sp_name") == step) & (F.col("event_timestamp") <= ntz_literal(as_of)))
        .agg(F.max("event_timestamp").alias("event_timestamp"))
    )


def _ntz_to_instant(c: Column) -> Column:
    """A UTC wall-clock ``timestamp_ntz`` as an instant, whatever the session zone."""
    micros = F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), c)
    return F.timestamp_micros(micros)


def _attempt_rows(task_runs: DataFrame, database: str, schema: str) -> DataFrame:
    """Attempts of one database and schema that have started.

    Copies of an attempt share its query id and every value, so ranking per
    task keeps one of them; no separate de-duplication shuffle is needed.
    """
    return task_runs.where(
        (F.col("database_name") == database)
        & (F.col("schema_name") == schema)
        & (F.col("state") != "SCHEDULED")
    )


def _newest_per(attempts: DataFrame, group: Sequence[str]) -> DataFrame:
    return keep_first(
        attempts,
        list(group),
        [F.col("query_start_time").desc_nulls_first(), F.col("completed_time").desc_nulls_first()],
    )


def latest_task_attempts(
    task_runs: DataFrame, since: datetime | str, database: str, schema: str
) -> DataFrame:
    """The newest attempt of each task (exact name) scheduled at or after ``since``."""
    rows = _attempt_rows(task_runs, database, schema).where(F.col("scheduled_time") >= utc_instant_literal(since))
    return _newest_per(rows, ["name"]).select(*ATTEMPT_COLUMNS)


def expected_tables(catalog: DataFrame, schema: str) -> DataFrame:
    """One row: distinct permanent base tables of ``schema`` other than the heartbeat."""
    return catalog.where(
        (F.col("table_schema") == schema)
        & (F.col("table_type") == "BASE TABLE")
        & (F.col("is_temporary") == "NO")
        & (F.col("table_name") != "HEARTBEAT")
    ).agg(F.count_distinct("table_name").alias("expected"))


def _combine_one_row(frames: list[DataFrame]) -> DataFrame:
    """Put the columns of several one-row aggregates side by side, without a join."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    cols = []
    for f in frames:
        cols += [F.max(c).alias(c) for c in f.columns]
    return out.agg(*cols)


def run_completeness(catalog: DataFrame, attempts: DataFrame, schema: str) -> DataFrame:
    """One row: expected tables, attempted tasks (heartbeat excluded on both sides)."""
    attempted = attempts.agg(F.count_if(F.col("name") != HEARTBEAT_TASK).alias("attempted"))
    both = _combine_one_row([expected_tables(catalog, schema), attempted])
    return both.select(
        F.coalesce("expected", F.lit(0)).cast("bigint").alias("expected"),
        F.coalesce("attempted", F.lit(0)).cast("bigint").alias("attempted"),
        (F.coalesce("attempted", F.lit(0)) >= F.coalesce("expected", F.lit(0))).alias("complete"),
    )


def _attempt_flags(retry_codes: Sequence[str]) -> dict[str, Column]:
    failed = F.col("state").isin(*FAILED_STATES)
    retryable = F.col("error_code").isin(*retry_codes)
    return {
        "fatal": failed & (F.col("error_code").isNull() | ~retryable),
        "retry": failed & F.coalesce(retryable, F.lit(False)),
        "executing": F.col("state") == "EXECUTING",
    }


def _attempt_summary(retry_codes: Sequence[str]) -> list[Column]:
    f = _attempt_flags(retry_codes)
    return [
        F.count(F.lit(1)).alias("n_attempts"),
        F.min(F.when(f["fatal"], F.col("name"))).alias("failed_task"),
        F.count_if(f["retry"]).alias("n_retry"),
        F.count_if(f["executing"]).alias("n_executing"),
        F.count_if(F.col("name") != HEARTBEAT_TASK).alias("attempted"),
    ]


def _verdict(long_running: Column) -> Column:
    n = F.coalesce(F.col("n_attempts"), F.lit(0))
    unfinished = (F.col("n_executing") > 0) | (F.col("attempted") < F.col("expected"))
    return (
        F.when(n == 0, F.lit("NOT_STARTED"))
        .when(F.col("failed_task").isNotNull(), F.lit("FAILED"))
        .when(((F.col("n_retry") > 0) | unfinished) & long_running, F.lit("LONG_RUNNING"))
        .when(F.col("n_retry") > 0, F.lit("RETRY"))
        .when(unfinished, F.lit("RUNNING"))
        .otherwise(F.lit("SUCCEEDED"))
    )


def _is_long(since: Column, as_of: Column) -> Column:
    return as_of > since + F.expr(f"INTERVAL {LONG_RUNNING_MINUTES} MINUTES")


def run_verdict(
    attempts: DataFrame,
    catalog: DataFrame,
    schema: str,
    since: datetime | str,
    as_of: datetime | str,
    retry_codes: Sequence[str] = RETRY_CODES,
) -> DataFrame:
    """One row: the verdict of a run from its newest attempts, and the failed task."""
    summary = attempts.agg(*_attempt_summary(retry_codes))
    both = _combine_one_row([summary, expected_tables(catalog, schema)])
    verdict = _verdict(_is_long(ntz_literal(since), ntz_literal(as_of)))
    return both.select(
        verdict.alias("verdict"),
        F.when(verdict == "FAILED", F.col("failed_task")).alias("failed_task"),
    )


def retry_candidates(attempts: DataFrame, retry_codes: Sequence[str] = RETRY_CODES) -> DataFrame:
    """Tasks whose newest attempt failed with a retryable code, ascending.

    Ranking comes first: a task that failed and then succeeded is not retried.
    """
    return attempts.where(_attempt_flags(retry_codes)["retry"]).select("name").orderBy("name")


def monitor_run(
    run_log: DataFrame,
    task_runs: DataFrame,
    catalog: DataFrame,
    as_of: datetime | str,
    database: str,
    schema: str,
    retry_codes: Sequence[str] = RETRY_CODES,
    started: DataFrame | None = None,
) -> DataFrame:
    """One row judging the latest run at ``as_of``: since, counts, verdict, retries.

    ``started`` is an earlier result of :func:`last_run_start`, to go on judging that run.

    The run start is a one-row aggregate joined to the history on a constant
    key with a broadcast (its size is one row), so nothing is collected.
    """
    start = last_run_start(run_log, as_of) if started is None else started
    start = start.select(F.col("event_timestamp").alias("since"), F.lit(1).alias("__one"))
    rows = _attempt_rows(task_runs, database, schema).withColumn("__one", F.lit(1))
    rows = rows.join(F.broadcast(start), "__one").where(
        F.col("scheduled_time") >= _ntz_to_instant(F.col("since"))
    )
    latest = _newest_per(rows, ["name"])
    flags = _attempt_flags(retry_codes)
    summary = latest.agg(
        *_attempt_summary(retry_codes),
        F.sort_array(F.collect_list(F.when(flags["retry"], F.col("name")))).alias("retry_tasks"),
    )
    since_row = start.select("since")
    both = _combine_one_row([summary, expected_tables(catalog, schema), since_row])
    verdict = _verdict(_is_long(F.col("since"), ntz_literal(as_of)))
    return both.select(
        "since",
        F.coalesce("expected", F.lit(0)).cast("bigint").alias("expected"),
        F.coalesce("attempted", F.lit(0)).cast("bigint").alias("attempted"),
        verdict.alias("verdict"),
        F.when(verdict == "FAILED", F.col("failed_task")).alias("failed_task"),
        F.coalesce("retry_tasks", F.array().cast("array<string>")).alias("retry_tasks"),
    )


def run_outcome_history(
    run_log: DataFrame,
    task_runs: DataFrame,
    catalog: DataFrame,
    database: str,
    schema: str,
    retry_codes: Sequence[str] = RETRY_CODES,
) -> DataFrame:
    """The verdict of every run in the log, judged 20 minutes after its start.

    Each attempt belongs to the newest run that started at or before its
    scheduled time: an as-of join done with bucketed windows
    (:func:`tidemark.operators.ordering.asof_marker`), not a range join.
    """
    starts = run_starts(run_log).select(F.col("event_timestamp").alias("since"))
    rows = _attempt_rows(task_runs, database, schema)
    owned = asof_marker(rows, utc_wall_clock("scheduled_time"), starts, "since", "day", "since").where(
        F.col("since").isNotNull()
    )
    latest = _newest_per(owned, ["since", "name"])
    per_run = latest.groupBy("since").agg(*_attempt_summary(retry_codes))
    expected = expected_tables(catalog, schema).withColumn("__one", F.lit(1))
    runs = starts.join(per_run, "since", "left").withColumn("__one", F.lit(1)).join(F.broadcast(expected), "__one")
    runs = runs.withColumn("attempted", F.coalesce("attempted", F.lit(0)).cast("bigint"))
    runs = runs.withColumn("expected", F.coalesce("expected", F.lit(0)).cast("bigint"))
    verdict = _verdict(F.lit(False))
    return runs.select(
        "since",
        "attempted",
        "expected",
        verdict.alias("verdict"),
        F.when(verdict == "FAILED", F.col("failed_task")).alias("failed_task"),
    )


def monitor_poll_sequence(
    run_log: DataFrame,
    task_runs: DataFrame,
    catalog: DataFrame,
    as_of: datetime | str,
    database: str,
    schema: str,
    polls: int = 4,
    interval_minutes: int = 5,
    retry_codes: Sequence[str] = RETRY_CODES,
) -> DataFrame:
    """Replay the monitor's polls of the latest run, stopping at a final verdict.

    Poll ``n`` sees the history as it stood at ``since + n * interval``: later
    rows are absent, unstarted ones are scheduled and unfinished ones are
    executing without an error code.  Each attempt is repeated once per poll
    (a fixed factor), then reduced per poll and task.
    """
    start = last_run_start(run_log, as_of).select(F.col("event_timestamp").alias("since"), F.lit(1).alias("__one"))
    poll_times = start.select(
        "__one", "since",
        F.explode(F.sequence(F.lit(1), F.lit(polls))).alias("poll"),
    ).withColumn("polled_at", F.col("since") + F.make_dt_interval(mins=F.col("poll") * F.lit(interval_minutes)))
    at = _ntz_to_instant(F.col("polled_at"))
    rows = (
        task_runs.where((F.col("database_name") == database) & (F.col("schema_name") == schema))
        .dropDuplicates(["query_id"])
        .withColumn("__one", F.lit(1))
        .join(F.broadcast(poll_times), "__one")
        .where((F.col("scheduled_time") >= _ntz_to_instant(F.col("since"))) & (F.col("scheduled_time") <= at))
    )
    not_started = F.col("query_start_time").isNull() | (F.col("query_start_time") > at)
    unfinished = F.col("completed_time").isNull() | (F.col("completed_time") > at)
    seen = rows.select(
        "poll", "name", "query_start_time",
        F.when(unfinished, F.lit(None).cast("timestamp")).otherwise(F.col("completed_time")).alias("completed_time"),
        F.when(not_started, F.lit("SCHEDULED")).when(unfinished, F.lit("EXECUTING")).otherwise(F.col("state")).alias("state"),
        F.when(not_started | unfinished, F.lit(None).cast("string")).otherwise(F.col("error_code")).alias("error_code"),
    ).where(F.col("state") != "SCHEDULED")
    latest = _newest_per(seen, ["poll", "name"])
    per_poll = latest.groupBy("poll").agg(*_attempt_summary(retry_codes))
    expected = expected_tables(catalog, schema).withColumn("__one", F.lit(1))
    judged = (
        poll_times.join(per_poll, "poll", "left")
        .join(F.broadcast(expected), "__one")
        .withColumn("attempted", F.coalesce("attempted", F.lit(0)))
        .withColumn("expected", F.coalesce("expected", F.lit(0)))
    )
    verdict = _verdict(_is_long(F.col("since"), F.col("polled_at")))
    judged = judged.select(
        F.col("poll").cast("int").alias("poll"),
        "polled_at",
        verdict.alias("verdict"),
        F.when(verdict == "FAILED", F.col("failed_task")).alias("failed_task"),
    )
    final = ~F.col("verdict").isin("RUNNING", "RETRY")
    w = Window.orderBy("poll").rowsBetween(Window.unboundedPreceding, -1)
    return (
        judged.withColumn("__finals_before", F.coalesce(F.sum(final.cast("int")).over(w), F.lit(0)))
        .where(F.col("__finals_before") == 0)
        .drop("__finals_before")
        .where(F.col("polled_at").isNotNull())
    )


def task_failure_summary(task_runs: DataFrame) -> DataFrame:
    """Failures per task (upper-cased name) and error code over all history."""
    return (
        task_runs.where(F.col("state").isin(*FAILED_STATES))
        .dropDuplicates(["query_id"])
        .groupBy(F.upper("name").alias("task"), "error_code")
        .agg(
            F.count(F.lit(1)).alias("failures"),
            F.min("scheduled_time").alias("first_failure"),
            F.max("scheduled_time").alias("last_failure"),
        )
    )


def _durations(task_runs: DataFrame) -> DataFrame:
    return (
        task_runs.where(
            (F.col("state") == "SUCCEEDED")
            & F.col("query_start_time").isNotNull()
            & F.col("completed_time").isNotNull()
        )
        .dropDuplicates(["query_id"])
        .select(
            F.upper("name").alias("task"),
            ((F.unix_micros("completed_time") - F.unix_micros("query_start_time")) / F.lit(1e6)).alias(
                "seconds"
            ),
        )
    )


def task_duration_stats(task_runs: DataFrame) -> DataFrame:
    """Runs, mean, least, greatest and total seconds of successful attempts per task."""
    return _durations(task_runs).groupBy("task").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("seconds").alias("avg_seconds"),
        F.min("seconds").alias("min_seconds"),
        F.max("seconds").alias("max_seconds"),
        F.sum("seconds").alias("total_seconds"),
    )


def task_duration_percentiles(task_runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of successful run time per task."""
    q = F.percentile_approx("seconds", [0.5, 0.95], accuracy)
    return _durations(task_runs).groupBy("task").agg(q.alias("q")).select(
        "task", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p95_s")
    )


def stuck_tasks(task_runs: DataFrame, as_of: datetime | str, limit_minutes: int = 20) -> DataFrame:
    """Attempts still executing ``limit_minutes`` or more after they started."""
    now = utc_instant_literal(as_of)
    return (
        task_runs.where(
            (F.col("state") == "EXECUTING")
            & (F.col("query_start_time") <= now - F.expr(f"INTERVAL {int(limit_minutes)} MINUTES"))
        )
        .dropDuplicates(["query_id"])
        .select(
            "query_id",
            "name",
            "query_start_time",
            F.floor((F.unix_micros(now) - F.unix_micros("query_start_time")) / F.lit(60_000_000)).cast("bigint").alias(
                "minutes_running"
            ),
        )
    )
