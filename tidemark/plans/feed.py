"""Read-only jobs over one feed folder (``<root>/<table>.parquet``).

The feed folder holds the changelogs ``pa_policy`` (policies) and ``cl_claim``
(claims), the ``heartbeat`` feed, the producer's manifest documents
(``feed_manifest``), the landing-area listing (``landed_files``), the load-task
history (``task_runs``), the ``run_log``, earlier ``audit_history`` rows and the
warehouse catalog (``catalog_tables``).  Every job takes ``(spark, root)`` plus
keyword parameters with the feed's defaults, and returns a lazy DataFrame.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import audit, claims, delays, discovery, history, merge, profile, runs, timeline, volume
from tidemark.sources import catalog as catalog_src
from tidemark.sources import listing, manifest
from tidemark.sources.tables import read_table

POLICIES, CLAIMS, HEARTBEAT = "pa_policy", "cl_claim", "heartbeat"
RAW_SCHEMA, MERGED_SCHEMA, DATABASE = "FEED_PA_RAW", "FEED_PA_MERGED", "FEEDDB"
AUDIT_AS_OF = "2025-04-01 00:00:00"
RUN_SINCE = "2025-03-31 00:00:00"
VERDICT_AS_OF = "2025-03-31 00:30:00"
STATE_AS_OF_MS = 1742083200000
DELTA_TO_MS = 1743465600000
LOSS_COLUMNS = ("policy_number", "policy_status", "term_premium", "effective_date", "expiration_date")


def _changelogs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name.upper(): read_table(spark, root, name) for name in (POLICIES, CLAIMS)}


def _raw_layer(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name.upper(): read_table(spark, root, name) for name in (POLICIES, CLAIMS, HEARTBEAT)}


# --- current state -----------------------------------------------------------


def current_policy_state(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every policy, with the soft-delete flag."""
    return merge.current_state(read_table(spark, root, POLICIES))


def current_claim_state(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every claim, with the soft-delete flag."""
    return merge.current_state(read_table(spark, root, CLAIMS))


def latest_change_per_key(spark: SparkSession, root: str, keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """The whole newest raw policy change per key, every column kept."""
    return merge.latest_change_per_key(read_table(spark, root, POLICIES), keys)


def flag_deleted_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every raw policy change with its soft-delete flag."""
    return merge.flag_deleted_changes(read_table(spark, root, POLICIES))


def strip_cdc_columns(spark: SparkSession, root: str) -> DataFrame:
    """Raw claim changes without the six bookkeeping columns."""
    return merge.strip_cdc_columns(read_table(spark, root, CLAIMS))


def policy_state_as_of(spark: SparkSession, root: str, as_of_ms: int = STATE_AS_OF_MS) -> DataFrame:
    """Policies' current state as the feed knew it at ``as_of_ms``."""
    return merge.state_as_of(read_table(spark, root, POLICIES), as_of_ms)


def deleted_policies(spark: SparkSession, root: str) -> DataFrame:
    """Policies whose current state is a delete, with the delete's time."""
    return merge.deleted_entities(read_table(spark, root, POLICIES), "policy_number")


def current_state_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows against current rows, live and deleted, per changelog."""
    return merge.current_state_counts(_changelogs(spark, root))


def claims_with_current_policy(spark: SparkSession, root: str) -> DataFrame:
    """Each live claim joined to its policy's current state."""
    return claims.claims_with_current_policy(current_claim_state(spark, root), current_policy_state(spark, root))


def orphan_claims(spark: SparkSession, root: str) -> DataFrame:
    """Live claims without a live policy, with the reason."""
    return claims.orphan_claims(current_claim_state(spark, root), current_policy_state(spark, root))


def live_reserves_by_cause(spark: SparkSession, root: str) -> DataFrame:
    """Open reserves of live claims per cause of loss."""
    return claims.live_reserves_by_cause(current_claim_state(spark, root))


# --- history -------------------------------------------------------------------


def policy_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every policy with its validity interval."""
    return history.version_history(read_table(spark, root, POLICIES))


def policy_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of status moves between consecutive policy versions."""
    return history.status_transitions(read_table(spark, root, POLICIES))


def out_of_order_changes(spark: SparkSession, root: str) -> DataFrame:
    """Policy changes that arrived after a newer change of the same policy."""
    return history.out_of_order_changes(read_table(spark, root, POLICIES))


def new_policies_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Policies first seen per day, and how many came from the initial load."""
    return history.new_entities_per_day(read_table(spark, root, POLICIES))


# --- profiles ------------------------------------------------------------------


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of every policy column."""
    return profile.column_null_profile(read_table(spark, root, POLICIES))


def change_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose bookkeeping would mislead the merge, by kind."""
    return profile.change_anomalies(_changelogs(spark, root))


def redelivered_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Change rows received more than once, per changelog."""
    return profile.redelivered_duplicates(_changelogs(spark, root))


def daily_change_volume(spark: SparkSession, root: str) -> DataFrame:
    """Changes per changelog and arrival day, by operation."""
    return profile.daily_change_volume(_changelogs(spark, root))


def hot_keys(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The policies with most changes and their share."""
    return profile.hot_keys(read_table(spark, root, POLICIES), k)


def key_change_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of history lengths per changelog."""
    return profile.key_change_frequency(_changelogs(spark, root))


def approx_distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct entities per changelog."""
    return profile.approx_distinct_keys(_changelogs(spark, root))


def replication_lag_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate lag percentiles per changelog."""
    return profile.replication_lag_percentiles(_changelogs(spark, root))


def replication_lag_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Exact lag statistics per changelog and hour of change time."""
    return profile.replication_lag_hourly(_changelogs(spark, root))


# --- manifest, listing and catalog --------------------------------------------------


def manifest_entries(spark: SparkSession, root: str) -> DataFrame:
    """Every manifest document flattened to one row per table key."""
    return manifest.manifest_entries(spark, read_table(spark, root, "feed_manifest")).drop("written_at")


def _newest_keys(spark: SparkSession, root: str) -> DataFrame:
    return discovery.manifest_table_keys(manifest.newest_entries(spark, read_table(spark, root, "feed_manifest")))


def tables_for_prefix(spark: SparkSession, root: str, prefix: str = "PA") -> DataFrame:
    """Newest-manifest keys belonging to one source application."""
    return discovery.prefix_filter(_newest_keys(spark, root), prefix)


def new_manifest_tables(spark: SparkSession, root: str, prefix: str = "ALL", schema: str = RAW_SCHEMA) -> DataFrame:
    """Newest-manifest tables with no base table in the raw layer."""
    return discovery.new_manifest_tables(_newest_keys(spark, root), read_table(spark, root, "catalog_tables"), schema, prefix)


def manifest_schema_versions(spark: SparkSession, root: str) -> DataFrame:
    """Schema versions each table declares in the newest manifest."""
    entries = manifest.newest_entries(spark, read_table(spark, root, "feed_manifest"))
    return discovery.schema_versions(entries)


def manifest_count_growth(spark: SparkSession, root: str) -> DataFrame:
    """Each key's claimed count against the previous document's."""
    return discovery.manifest_count_growth(manifest.manifest_entries(spark, read_table(spark, root, "feed_manifest")))


def manifest_listing_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Manifest tables without data, and data folders without a manifest entry."""
    folders = listing.folders_holding_data(read_table(spark, root, "landed_files"))
    return discovery.manifest_listing_gaps(_newest_keys(spark, root), folders)


def tables_missing_from_manifest(spark: SparkSession, root: str, schema: str = RAW_SCHEMA) -> DataFrame:
    """Raw base tables the newest manifest no longer lists."""
    return audit.tables_missing_from_manifest(read_table(spark, root, "catalog_tables"), _newest_keys(spark, root), schema)


def views_to_refresh(
    spark: SparkSession, root: str, as_of: str | datetime = AUDIT_AS_OF,
    raw_schema: str = RAW_SCHEMA, merged_schema: str = MERGED_SCHEMA,
) -> DataFrame:
    """Raw tables whose merged view is missing or changed within a day."""
    return discovery.views_to_refresh(read_table(spark, root, "catalog_tables"), as_of, raw_schema, merged_schema)


def table_inventory(spark: SparkSession, root: str, layer: str = RAW_SCHEMA) -> DataFrame:
    """Tables and views of a layer with exact raw row counts."""
    counts = catalog_src.raw_row_counts(_raw_layer(spark, root))
    return catalog_src.table_inventory(read_table(spark, root, "catalog_tables"), counts, layer)


def landed_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Landed files per table folder with paths relative to the folder."""
    return listing.table_files(read_table(spark, root, "landed_files"))


def newest_file_per_folder(spark: SparkSession, root: str) -> DataFrame:
    """The newest '.snappy.parquet' file of each table and first-level folder."""
    return listing.newest_file_per_folder(read_table(spark, root, "landed_files"))


def unloadable_files(spark: SparkSession, root: str) -> DataFrame:
    """Files in table folders that a load skips or fails on."""
    return listing.unloadable_files(read_table(spark, root, "landed_files"))


def landing_volume_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Files and bytes landed per table folder and day."""
    return listing.landing_volume_by_day(read_table(spark, root, "landed_files"))


def pending_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed data files not yet covered by a successful load."""
    return listing.pending_files(read_table(spark, root, "landed_files"), read_table(spark, root, "task_runs"))


# --- audit ---------------------------------------------------------------------


def heartbeat_freshness(spark: SparkSession, root: str, as_of: str | datetime = AUDIT_AS_OF, limit_minutes: int = 20) -> DataFrame:
    """Age of the newest heartbeat and whether it is stale."""
    return audit.heartbeat_freshness(read_table(spark, root, HEARTBEAT), as_of, limit_minutes)


def heartbeat_gaps(spark: SparkSession, root: str, limit_minutes: float = 20) -> DataFrame:
    """Periods when the heartbeat stopped for longer than the limit."""
    return audit.heartbeat_gaps(read_table(spark, root, HEARTBEAT), limit_minutes)


def reconcile_counts(spark: SparkSession, root: str, as_of: str | datetime = AUDIT_AS_OF) -> DataFrame:
    """Manifest-versus-raw count rows for the newest manifest."""
    entries = manifest.newest_entries(spark, read_table(spark, root, "feed_manifest"))
    counts = catalog_src.raw_row_counts(_raw_layer(spark, root))
    return audit.reconcile_counts(entries, counts, as_of)


def latest_audit_per_table(spark: SparkSession, root: str) -> DataFrame:
    """The newest audit row of each table."""
    return audit.latest_audit(read_table(spark, root, "audit_history"))


def audit_violations(spark: SparkSession, root: str, threshold: float = 0) -> DataFrame:
    """Tables whose latest audit is short by more than the threshold."""
    return audit.audit_violations(read_table(spark, root, "audit_history"), threshold)


def audit_summary(spark: SparkSession, root: str, threshold: float = 0, k: int = 3) -> DataFrame:
    """One-line verdict of the latest audits."""
    return audit.audit_summary(audit.audit_violations(read_table(spark, root, "audit_history"), threshold), k)


def audit_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Day-by-day course of each table's count difference."""
    return audit.audit_daily_trend(read_table(spark, root, "audit_history"))


# --- load runs -------------------------------------------------------------------


def last_load_run_start(spark: SparkSession, root: str, step: str = runs.LOAD_ALL_STEP, as_of: str | datetime = AUDIT_AS_OF) -> DataFrame:
    """When the newest load-all run started."""
    return runs.last_run_start(read_table(spark, root, "run_log"), as_of, step)


def latest_task_attempts(
    spark: SparkSession, root: str, since: str | datetime = RUN_SINCE, database: str = DATABASE, schema: str = RAW_SCHEMA
) -> DataFrame:
    """The newest attempt of each load task since a run started."""
    return runs.latest_task_attempts(read_table(spark, root, "task_runs"), since, database, schema)


def load_run_completeness(
    spark: SparkSession, root: str, since: str | datetime = RUN_SINCE, database: str = DATABASE, schema: str = RAW_SCHEMA
) -> DataFrame:
    """Whether every expected raw table has an attempt in the run."""
    attempts = latest_task_attempts(spark, root, since, database, schema)
    return runs.run_completeness(read_table(spark, root, "catalog_tables"), attempts, schema)


def load_run_verdict(
    spark: SparkSession, root: str, since: str | datetime = RUN_SINCE, as_of: str | datetime = VERDICT_AS_OF,
    database: str = DATABASE, schema: str = RAW_SCHEMA, retry_codes: tuple[str, ...] = runs.RETRY_CODES,
) -> DataFrame:
    """Classify the run started at ``since``."""
    attempts = latest_task_attempts(spark, root, since, database, schema)
    return runs.run_verdict(attempts, read_table(spark, root, "catalog_tables"), schema, since, as_of, retry_codes)


def retry_candidates(
    spark: SparkSession, root: str, since: str | datetime = RUN_SINCE, database: str = DATABASE,
    schema: str = RAW_SCHEMA, retry_codes: tuple[str, ...] = runs.RETRY_CODES,
) -> DataFrame:
    """Tasks whose newest attempt failed with a retryable code."""
    return runs.retry_candidates(latest_task_attempts(spark, root, since, database, schema), retry_codes)


def monitor_report(
    spark: SparkSession, root: str, as_of: str | datetime = AUDIT_AS_OF, database: str = DATABASE,
    schema: str = RAW_SCHEMA, retry_codes: tuple[str, ...] = runs.RETRY_CODES,
) -> DataFrame:
    """The monitor's one-row judgement of the latest run (no side effects)."""
    return runs.monitor_run(
        read_table(spark, root, "run_log"), read_table(spark, root, "task_runs"),
        read_table(spark, root, "catalog_tables"), as_of, database, schema, retry_codes,
    )


def run_outcome_history(spark: SparkSession, root: str, database: str = DATABASE, schema: str = RAW_SCHEMA) -> DataFrame:
    """The verdict of every load run in the log."""
    return runs.run_outcome_history(
        read_table(spark, root, "run_log"), read_table(spark, root, "task_runs"),
        read_table(spark, root, "catalog_tables"), database, schema,
    )


def monitor_poll_sequence(
    spark: SparkSession, root: str, as_of: str | datetime = AUDIT_AS_OF, database: str = DATABASE, schema: str = RAW_SCHEMA
) -> DataFrame:
    """Replay the monitor's polls of the latest run."""
    return runs.monitor_poll_sequence(
        read_table(spark, root, "run_log"), read_table(spark, root, "task_runs"),
        read_table(spark, root, "catalog_tables"), as_of, database, schema,
    )


def task_failure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Failures per task and error code."""
    return runs.task_failure_summary(read_table(spark, root, "task_runs"))


def task_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Run time of successful attempts per task."""
    return runs.task_duration_stats(read_table(spark, root, "task_runs"))


def task_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and p95 run time per task."""
    return runs.task_duration_percentiles(read_table(spark, root, "task_runs"))


def stuck_tasks(spark: SparkSession, root: str, as_of: str | datetime = AUDIT_AS_OF, limit_minutes: int = 20) -> DataFrame:
    """Attempts still executing long after they started."""
    return runs.stuck_tasks(read_table(spark, root, "task_runs"), as_of, limit_minutes)


def change_volume_anomalies(spark: SparkSession, root: str, threshold: float = 3.5) -> DataFrame:
    """Table-hours whose change volume departs from the learned baseline."""
    return volume.change_volume_anomalies(_raw_layer(spark, root), threshold)


def table_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Newest change and arrival of each changelog against the newest heartbeat."""
    return audit.table_freshness(_changelogs(spark, root), read_table(spark, root, HEARTBEAT))


# --- state over time -----------------------------------------------------------


def policy_at_loss_date(spark: SparkSession, root: str) -> DataFrame:
    """Each live claim with its policy as it stood on the day of the loss."""
    return timeline.policies_at_loss(read_table(spark, root, CLAIMS), read_table(spark, root, POLICIES), LOSS_COLUMNS)


def daily_policy_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Live policies and their premium at the end of every day, by product and currency."""
    return timeline.daily_portfolio(read_table(spark, root, POLICIES))


def portfolio_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How late changes corrected the book of policies that each day closed with."""
    return timeline.portfolio_restatements(read_table(spark, root, POLICIES))


def policy_delta_extract(spark: SparkSession, root: str, from_ms: int = STATE_AS_OF_MS, to_ms: int = DELTA_TO_MS) -> DataFrame:
    """Inserts, updates and deletes that turn the policies known at one moment into those of another."""
    policies = read_table(spark, root, POLICIES)
    return timeline.state_delta(merge.state_as_of(policies, from_ms), merge.state_as_of(policies, to_ms))


def heartbeat_outage_report(
    spark: SparkSession, root: str, as_of: str | datetime = AUDIT_AS_OF, limit_minutes: float = 20, database: str = DATABASE, schema: str = RAW_SCHEMA
) -> DataFrame:
    """Outages of the heartbeat, and whether loads went on meanwhile."""
    tables = (read_table(spark, root, t) for t in (HEARTBEAT, "run_log", "task_runs"))
    return delays.heartbeat_outage_report(*tables, as_of, database, schema, limit_minutes)


def landing_to_load_delay(spark: SparkSession, root: str) -> DataFrame:
    """How long landed files waited for the next load of their table, by table and day."""
    return delays.landing_to_load_delay(read_table(spark, root, "landed_files"), read_table(spark, root, "task_runs"))


def landed_column_history(spark: SparkSession, root: str) -> DataFrame:
    """The columns of each table's landed files with their types and times."""
    return listing.column_history(read_table(spark, root, "landed_files"), read_table(spark, root, "landed_schemas"))
