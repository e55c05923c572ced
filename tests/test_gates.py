"""The audit and monitor gates: what they write, and when they fail."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidemark.plans import gates

TASK_SCHEMA = (
    "query_id string, name string, database_name string, schema_name string, state string, error_code string, "
    "error_message string, scheduled_time timestamp, query_start_time timestamp, completed_time timestamp, "
    "attempt_number int"
)
CATALOG_SCHEMA = (
    "table_catalog string, table_schema string, table_name string, table_type string, is_temporary string, "
    "created timestamp, last_ddl timestamp"
)


def _ts(text):
    return datetime.fromisoformat(text)


def _run_log(spark, path):
    # A run log, task history and catalog made up for these tests.
    spark.createDataFrame(
        [('{"SP_NAME": "LOAD_ALL_RAW", "ENV": "PROD"}', _ts("2025-03-31 10:00:00"))],
        "log_info string, event_timestamp timestamp_ntz",
    ).write.parquet(path)


def _catalog(spark):
    rows = [("DB", "FEED_PA_RAW", t, "BASE TABLE", "NO", _ts("2025-01-01 00:00:00"), _ts("2025-01-01 00:00:00"))
            for t in ("PA_POLICY", "CL_CLAIM", "HEARTBEAT")]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def _attempt(qid, name, state, code=None):
    return (qid, name, "FEEDDB", "FEED_PA_RAW", state, code, None, _ts("2025-03-31 10:01:00"),
            _ts("2025-03-31 10:02:00"), None if state == "EXECUTING" else _ts("2025-03-31 10:03:00"), 1)


def test_monitor_reloads_retry_tasks_and_logs_its_start(spark, scratch):
    log = f"{scratch}/run_log"
    _run_log(spark, log)
    runs = spark.createDataFrame(
        [_attempt("1", "PA_POLICY_COPY_TASK", "FAILED", "110000"), _attempt("2", "CL_CLAIM_COPY_TASK", "SUCCEEDED")],
        TASK_SCHEMA,
    )
    reloaded = []
    row = gates.monitor_load_run(
        spark, log, lambda: runs, _catalog(spark), "2025-03-31 10:10:00", reload=reloaded.append
    ).first()
    assert row["verdict"] == "RETRY" and list(row["retry_tasks"]) == ["PA_POLICY_COPY_TASK"]
    assert reloaded == [["PA_POLICY_COPY_TASK"]]
    started = spark.read.parquet(log).where(F.col("log_info").contains("MONITOR_LOAD")).collect()
    assert len(started) == 1 and '"STATUS":"STARTED"' in started[0]["log_info"].replace(" ", "")


def test_monitor_fails_on_a_fatal_error(spark, scratch):
    log = f"{scratch}/run_log"
    _run_log(spark, log)
    runs = spark.createDataFrame(
        [_attempt("1", "PA_POLICY_COPY_TASK", "FAILED", "002003"), _attempt("2", "CL_CLAIM_COPY_TASK", "SUCCEEDED")],
        TASK_SCHEMA,
    )
    with pytest.raises(gates.GateFailed, match="PA_POLICY_COPY_TASK") as failed:
        gates.monitor_load_run(spark, log, lambda: runs, _catalog(spark), "2025-03-31 10:10:00")
    assert failed.value.rows.first()["verdict"] == "FAILED"


def _audit_inputs(spark, beat_time, claimed):
    # A heartbeat, manifest and raw table made up for these tests.
    heartbeat = spark.createDataFrame([(_ts(beat_time),)], "createtime timestamp_ntz")
    entry = f'{{"totalProcessedRecordsCount": {claimed}, "lastSuccessfulWriteTimestamp": "1", "schemaHistory": {{}}}}'
    manifest = spark.createDataFrame(
        [(1, _ts("2025-03-31 23:00:00"), f'{{"pa_policy": {entry}}}')], "manifest_id bigint, written_at timestamp_ntz, body string"
    )
    raw = {"PA_POLICY": spark.range(3).withColumnRenamed("id", "x")}
    return heartbeat, manifest, raw


def _empty_history(spark, path):
    spark.createDataFrame(
        [], "cda_raw_table_name string, src_row_count bigint, tgt_raw_count bigint, parquet_write_timestamp timestamp_ntz, "
        "schemahistory string, target_load_timestamp timestamp_ntz, audit_diff bigint, "
        "audit_diff_percent decimal(8,4)",
    ).write.parquet(path)


def test_stale_heartbeat_writes_nothing(spark, scratch):
    history = f"{scratch}/audit_history"
    _empty_history(spark, history)
    heartbeat, manifest, raw = _audit_inputs(spark, "2025-03-31 23:00:00", 3)
    with pytest.raises(gates.StaleFeed, match="60 minutes"):
        gates.audit_raw_counts(spark, heartbeat, manifest, raw, history, "2025-04-01 00:00:00")
    assert spark.read.parquet(history).count() == 0


def test_shortfall_is_appended_before_the_failure(spark, scratch):
    history = f"{scratch}/audit_history"
    _empty_history(spark, history)
    heartbeat, manifest, raw = _audit_inputs(spark, "2025-03-31 23:59:00", 5)
    with pytest.raises(gates.GateFailed, match="PA_POLICY audit_diff: 2") as failed:
        gates.audit_raw_counts(spark, heartbeat, manifest, raw, history, "2025-04-01 00:00:00")
    assert [(r[0], r[1]) for r in failed.value.rows.collect()] == [(2, "PA_POLICY")]
    stored = spark.read.parquet(history).collect()
    assert len(stored) == 1 and stored[0]["tgt_raw_count"] == 3 and float(stored[0]["audit_diff_percent"]) == 40.0


def test_balanced_audit_passes(spark, scratch):
    history = f"{scratch}/audit_history"
    _empty_history(spark, history)
    heartbeat, manifest, raw = _audit_inputs(spark, "2025-03-31 23:59:00", 3)
    assert gates.audit_raw_counts(spark, heartbeat, manifest, raw, history, "2025-04-01 00:00:00").count() == 0
    assert spark.read.parquet(history).count() == 1
