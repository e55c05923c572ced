"""Feed audits: heartbeat freshness and gaps, manifest-versus-raw counts.

An audit row compares the count a manifest entry claims with the rows its raw
table holds.  ``audit_diff`` is source minus target; the percent is
``diff * 100 / source`` rounded half away from zero to four decimals, NULL when
the source count is 0 or NULL or the value needs more than four integer digits.
The violation test is signed: a raw surplus never fails, nor does a shortfall
that rounds to 0.0000 percent.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import epoch_ms_to_utc, minute_boundaries_between, ntz_literal
from tidemark.operators.ordering import with_next
from tidemark.operators.topn import keep_first

HEARTBEAT = "HEARTBEAT"
AUDIT_COLUMNS = (
    "cda_raw_table_name",
    "src_row_count",
    "tgt_raw_count",
    "parquet_write_timestamp",
    "schemahistory",
    "target_load_timestamp",
    "audit_diff",
    "audit_diff_percent",
)


def heartbeat_freshness(heartbeat: DataFrame, as_of: datetime | str, limit_minutes: int = 20) -> DataFrame:
    """Newest beat, its age in minute boundaries at ``as_of``, and staleness.

    With no beat at all the age is NULL and the feed counts as stale.
    """
    newest = heartbeat.agg(F.max("createtime").alias("createtime"))
    age = minute_boundaries_between("createtime", ntz_literal(as_of))
    return newest.select(
        "createtime",
        age.cast("bigint").alias("last_updated_mins"),
        F.coalesce(age > F.lit(limit_minutes), F.lit(True)).alias("is_stale"),
    )


def heartbeat_gaps(heartbeat: DataFrame, limit_minutes: float = 20) -> DataFrame:
    """Pairs of consecutive beats further apart than ``limit_minutes``.

    Beats are ordered inside UTC hours in parallel and bridged across hours
    (:func:`tidemark.operators.ordering.with_next`), never in one global task.
    Equal times give zero-length pairs, which never qualify, so duplicates need
    no separate pass unless the limit is negative.
    """
    beats = heartbeat.where(F.col("createtime").isNotNull()).select("createtime")
    if limit_minutes < 0:
        beats = beats.distinct()
    paired = with_next(beats, "createtime", F.date_trunc("hour", F.col("createtime")), "gap_end")
    minutes = F.timestamp_diff("MICROSECOND", F.col("createtime"), F.col("gap_end")) / F.lit(60_000_000.0)
    return (
        paired.where(F.col("gap_end").isNotNull())
        .select(F.col("createtime").alias("gap_start"), "gap_end", minutes.alias("gap_minutes"))
        .where(F.col("gap_minutes") > F.lit(float(limit_minutes)))
    )


def diff_percent(diff: Column, source: Column) -> Column:
    """``diff * 100 / source`` rounded half away from zero to 4 decimals.

    Integer arithmetic on ten-thousandths avoids double rounding.  NULL when the
    source is 0 or NULL, or the percent would need more than four integer digits.
    """
    # Decimals first: a very large claimed count would overflow a long.
    ad, asrc = F.abs(diff.cast("decimal(20,0)")), F.abs(source.cast("decimal(20,0)"))
    fits = (source != 0) & (ad * F.lit(100) <= asrc * F.lit(10000))
    n = (ad * F.lit(1_000_000)).cast("decimal(38,0)")
    d = asrc.cast("decimal(38,0)")
    m, dd = n * F.lit(2) + d, d * F.lit(2)
    # (m - m % dd) / dd divides exactly, so no rounding happens in the division.
    q = ((m - m % dd) / dd).cast("decimal(38,0)")
    signed = F.when(F.signum(diff) * F.signum(source) < 0, -q).otherwise(q)
    pct = (signed / F.lit(10000)).cast("decimal(38,4)")
    return F.when(fits, pct.try_cast("decimal(8,4)"))


def reconcile_counts(entries: DataFrame, raw_counts: DataFrame, as_of: datetime | str) -> DataFrame:
    """Audit rows: manifest entries joined to raw tables on the upper-cased key.

    ``entries`` has ``table_name, src_row_count, parquet_write_timestamp,
    schema_history``; ``raw_counts`` has ``table_name`` (upper case) and
    ``row_count``.  Keys are not cut at '/'; entries without a raw table are
    left out.  Both sides hold one row per table, so the join is cheap.
    """
    e = entries.select(
        F.upper("table_name").alias("cda_raw_table_name"),
        "src_row_count",
        "parquet_write_timestamp",
        F.col("schema_history").alias("schemahistory"),
    )
    r = raw_counts.select(F.col("table_name").alias("cda_raw_table_name"), F.col("row_count").alias("tgt_raw_count"))
    j = e.join(r, "cda_raw_table_name", "inner")
    diff = (F.col("src_row_count") - F.col("tgt_raw_count")).cast("bigint")
    return j.select(
        "cda_raw_table_name",
        "src_row_count",
        F.col("tgt_raw_count").cast("bigint").alias("tgt_raw_count"),
        "parquet_write_timestamp",
        "schemahistory",
        ntz_literal(as_of).alias("target_load_timestamp"),
        diff.alias("audit_diff"),
        diff_percent(diff, F.col("src_row_count")).alias("audit_diff_percent"),
    )


def latest_audit(history: DataFrame) -> DataFrame:
    """The newest audit row of each table (exact name), over all history."""
    return keep_first(history, ["cda_raw_table_name"], [F.col("target_load_timestamp").desc_nulls_last()])


def audit_violations(history: DataFrame, threshold: float | str | Decimal = 0) -> DataFrame:
    """Tables whose latest audit is short by more than ``threshold`` percent."""
    latest = latest_audit(history.select("cda_raw_table_name", "target_load_timestamp", "audit_diff",
                                         "audit_diff_percent"))
    t = F.lit(Decimal(str(threshold)))
    return (
        latest.where(
            (F.col("audit_diff") != 0)
            & (F.col("cda_raw_table_name") != HEARTBEAT)
            & (F.col("audit_diff_percent") > t)
        )
        .select("audit_diff", "cda_raw_table_name")
        .orderBy(F.col("audit_diff").desc(), F.col("cda_raw_table_name").asc())
    )


def audit_summary(violations: DataFrame, k: int = 3) -> DataFrame:
    """One row: balanced, number of failing tables and the first ``k`` of them.

    The violations hold at most one row per table, so ranking them in one
    window is bounded by the number of tables.
    """
    w = Window.partitionBy(F.lit(1)).orderBy(F.col("audit_diff").desc(), F.col("cda_raw_table_name").asc())
    ranked = violations.select(
        F.row_number().over(w).alias("__rank"),
        F.concat(F.col("cda_raw_table_name"), F.lit(" audit_diff: "), F.col("audit_diff").cast("string")).alias("__txt"),
    )
    top = F.filter(F.sort_array(F.collect_list(F.struct("__rank", "__txt"))), lambda x: x["__rank"] <= k)
    return ranked.agg(F.count(F.lit(1)).alias("n_tables"), top.alias("__top")).select(
        (F.col("n_tables") == 0).alias("balanced"),
        "n_tables",
        F.array_join(F.transform("__top", lambda x: x["__txt"]), "\n").alias("top_tables"),
    )


def audit_daily_trend(history: DataFrame) -> DataFrame:
    """Per table and day of audit: runs, diff range, last diff and violations."""
    return history.groupBy("cda_raw_table_name", F.to_date("target_load_timestamp").alias("audit_day")).agg(
        F.count(F.lit(1)).alias("audits"),
        F.min("audit_diff").alias("min_diff"),
        F.max("audit_diff").alias("max_diff"),
        F.max_by("audit_diff", "target_load_timestamp").alias("last_diff"),
        F.count_if((F.col("audit_diff") != 0) & (F.col("audit_diff_percent") > 0)).alias("violations"),
    )


def tables_missing_from_manifest(catalog: DataFrame, manifest_keys: DataFrame, raw_schema: str) -> DataFrame:
    """Raw base tables (heartbeat aside) that no key of the manifest names."""
    base = catalog.where(
        (F.col("table_schema") == raw_schema)
        & (F.col("table_type") == "BASE TABLE")
        & (F.upper("table_name") != HEARTBEAT)
    ).select("table_name").distinct()
    keys = manifest_keys.select(F.lower(F.substring_index("table_name", "/", 1)).alias("__key")).distinct()
    return base.join(keys, F.lower(base["table_name"]) == keys["__key"], "left_anti")


def table_freshness(tables: dict[str, DataFrame], heartbeat: DataFrame) -> DataFrame:
    """Per changelog, its newest change and arrival against the newest heartbeat.

    A live feed keeps beating while a single table can stall; a table whose
    newest arrival lags the heartbeat by far is the one to look at.  Each table
    is one global aggregate (partial per task), so the result has one row per
    table whatever the data size.
    """
    beat = heartbeat.agg(F.max("createtime").alias("heartbeat_at")).withColumn("__one", F.lit(1))
    frames = [
        df.agg(
            F.max("gwcbi___payload_ts_ms").alias("__newest_change_ms"),
            F.max("gwcbi___connector_ts_ms").alias("__newest_arrival_ms"),
        ).select(F.lit(name).alias("table_name"), "__newest_change_ms", "__newest_arrival_ms")
        for name, df in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    newest_arrival = epoch_ms_to_utc("__newest_arrival_ms")
    behind = F.timestamp_diff("MILLISECOND", newest_arrival, F.col("heartbeat_at")) / F.lit(60_000.0)
    # The heartbeat side is a one-row aggregate: a broadcast of known size.
    return out.withColumn("__one", F.lit(1)).join(F.broadcast(beat), "__one").select(
        "table_name",
        epoch_ms_to_utc("__newest_change_ms").alias("newest_change"),
        newest_arrival.alias("newest_arrival"),
        "heartbeat_at",
        behind.alias("minutes_behind_heartbeat"),
    )


def compare_contents(landed: DataFrame, raw: DataFrame, day: Column) -> DataFrame:
    """Per ``day``, how many copies of landed rows the raw table lacks, and how many of its rows never landed.

    Rows are the same if all columns of ``landed`` are; columns match by name ignoring case, and one that ``raw`` lacks counts
    as null there.  Each row is stood for by 128 bits of hashes over its values and over which of them are null, so
    whole rows are never shuffled, and copies are counted before the shuffle.
    """
    known = {c.lower(): c for c in raw.columns}

    def marked(rows: DataFrame, columns: list[Column], side: str) -> DataFrame:
        rows = rows.select(*[c.alias(name) for c, name in zip(columns, landed.columns)])
        values = [F.col(f"`{c}`") for c in landed.columns]
        empty = F.concat(*[F.when(v.isNull(), "1").otherwise("0") for v in values])
        here = [F.lit(int(side == s)).alias(s) for s in ("landed", "raw")]
        return rows.select(day.alias("day"), F.xxhash64(empty, *values).alias("a"), F.xxhash64(F.lit(1), *reversed(values), empty).alias("b"), *here)

    own = [F.col(f"`{known[c.lower()]}`") if c.lower() in known else F.lit(None).cast(landed.schema[c].dataType) for c in landed.columns]
    both = marked(landed, [F.col(f"`{c}`") for c in landed.columns], "landed").unionByName(
        marked(raw, [c.cast(landed.schema[name].dataType) for c, name in zip(own, landed.columns)], "raw")
    )
    rows = both.groupBy("day", "a", "b").agg(F.sum("landed").alias("landed"), F.sum("raw").alias("raw"))
    over = lambda a, b: F.sum(F.greatest(F.col(a) - F.col(b), F.lit(0)))
    return rows.groupBy("day").agg(
        F.sum("landed").alias("landed_rows"), F.sum("raw").alias("raw_rows"),
        over("landed", "raw").alias("missing_rows"), over("raw", "landed").alias("surplus_rows"),
    )
