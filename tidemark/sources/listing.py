"""The landing-area listing: one row per landed file.

A listing has ``relative_path`` (``<table>/<schema folder>/<write time>/<file>``,
plus ``manifest.json`` at the root), ``size`` and ``last_modified``.  It can be a
table of its own or come from :func:`list_landing_area`, which lists a real
folder with Spark's ``binaryFile`` source without reading file contents.
"""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import after_first_segment, file_name, first_segment, utc_wall_clock
from tidemark.operators.topn import keep_first

# File-name rules of the two readers of landed files: schema inference reads
# only '.snappy.parquet' files, the load reads any name ending in '.parquet'.
# Both are case-sensitive with a literal dot.
INFERENCE_SUFFIX = ".snappy.parquet"
LOAD_SUFFIX = ".parquet"


def list_landing_area(spark: SparkSession, root: str) -> DataFrame:
    """List every file under ``root`` recursively, without reading contents.

    Spark keeps the file index on the driver, so on a very large landing area
    list one table folder at a time.  ``binaryFile`` omits empty files and names
    starting with '_' or '.'.
    """
    base = root.rstrip("/") + "/"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", "modificationTime")
    )
    rel = F.expr(f"substring(path, instr(path, '{_strip_scheme(base)}') + {len(_strip_scheme(base))})")
    return files.select(
        rel.alias("relative_path"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("last_modified"),
    )


def _strip_scheme(path: str) -> str:
    """The path as it stands in every spelling of its URI: ``file:/a``, ``file:///a`` and ``/a`` give ``/a``."""
    parts = urlsplit(path)
    return f"//{parts.netloc}{parts.path}" if parts.netloc else parts.path


def table_files(listing: DataFrame) -> DataFrame:
    """Files inside table folders: ``table_name`` (first segment, case kept) and
    ``relative_path`` relative to the table folder.  Root files are left out."""
    return listing.where(F.col("relative_path").contains("/")).select(
        first_segment("relative_path").alias("table_name"),
        after_first_segment("relative_path").alias("relative_path"),
        "size",
        "last_modified",
    )


def data_files(listing: DataFrame, suffix: str = LOAD_SUFFIX) -> DataFrame:
    """Listing rows inside table folders whose file name ends exactly in ``suffix``."""
    return listing.where(
        F.col("relative_path").contains("/") & F.col("relative_path").endswith(suffix)
    )


def newest_file_per_folder(listing: DataFrame, suffix: str = INFERENCE_SUFFIX) -> DataFrame:
    """The newest data file of each table and first-level folder.

    Paths need at least two '/'.  Ties on ``last_modified`` go to the smaller
    path.  Output keeps the full path as listed.
    """
    p = F.col("relative_path")
    candidates = listing.where(
        (F.size(F.split(p, "/")) >= 3) & p.endswith(suffix)
    ).select(
        first_segment(p).alias("table_name"),
        F.split_part(p, F.lit("/"), F.lit(2)).alias("folder"),
        "relative_path",
        "last_modified",
    )
    return keep_first(
        candidates,
        ["table_name", "folder"],
        [F.col("last_modified").desc_nulls_last(), F.col("relative_path").asc()],
    )


def newest_data_file(listing: DataFrame, suffix: str = INFERENCE_SUFFIX) -> DataFrame:
    """Per table, its newest data file in any folder, or in none; ties go to the smaller path."""
    candidates = data_files(listing, suffix).select(first_segment("relative_path").alias("table_name"), "relative_path", "last_modified")
    return keep_first(
        candidates,
        ["table_name"],
        [F.col("last_modified").desc_nulls_last(), F.col("relative_path").asc()],
    )


def unloadable_files(listing: DataFrame) -> DataFrame:
    """Files in table folders that a load skips or fails on, with the first reason.

    HIDDEN: the name starts with '.' or '_'; NOT_PARQUET: it does not end exactly
    in '.parquet'; EMPTY: size 0.
    """
    name = file_name("relative_path")
    reason = (
        F.when(name.startswith(".") | name.startswith("_"), F.lit("HIDDEN"))
        .when(~name.endswith(LOAD_SUFFIX), F.lit("NOT_PARQUET"))
        .when(F.col("size") == 0, F.lit("EMPTY"))
    )
    return (
        listing.where(F.col("relative_path").contains("/"))
        .select("relative_path", first_segment("relative_path").alias("table_name"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def landing_volume_by_day(listing: DataFrame) -> DataFrame:
    """Files, data files and bytes per table folder and UTC day of modification."""
    return (
        listing.where(F.col("relative_path").contains("/"))
        .groupBy(
            first_segment("relative_path").alias("table_name"),
            F.to_date(utc_wall_clock("last_modified")).alias("day"),
        )
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count_if(F.col("relative_path").endswith(LOAD_SUFFIX)).alias("data_files"),
            F.sum("size").cast("bigint").alias("bytes"),
        )
    )


def pending_files(listing: DataFrame, task_runs: DataFrame) -> DataFrame:
    """Data files landed after the newest successful load of their table.

    A table's task is its folder name upper-cased plus ``_COPY_TASK``.  The
    per-task summary has one row per task, so it is small whatever the size of
    the history; it is joined on the task name.
    """
    last_load = (
        task_runs.where(F.col("state") == "SUCCEEDED")
        .groupBy("name")
        .agg(F.max("query_start_time").alias("last_load_start"))
    )
    files = data_files(listing).select(
        "relative_path",
        first_segment("relative_path").alias("table_name"),
        "last_modified",
        F.concat(F.upper(first_segment("relative_path")), F.lit("_COPY_TASK")).alias("task"),
    )
    joined = files.join(last_load, files["task"] == last_load["name"], "left")
    return joined.where(
        F.col("last_load_start").isNull() | (F.col("last_modified") > F.col("last_load_start"))
    ).select("relative_path", "table_name", "last_modified", "last_load_start")


def folders_holding_data(listing: DataFrame, suffix: str = INFERENCE_SUFFIX) -> DataFrame:
    """Lower-cased first path segments with their number of data files."""
    return (
        data_files(listing, suffix)
        .groupBy(F.lower(first_segment("relative_path")).alias("table_name"))
        .agg(F.count(F.lit(1)).alias("data_files"))
    )


def column_history(listing: DataFrame, schemas: DataFrame) -> DataFrame:
    """Which columns the landed data files of each table hold, since when and with which types.

    ``schemas`` has the ``columns`` (``name`` and ``type``) of each ``relative_path``.  Names match ignoring case.  Types
    conflict unless a load can widen one to the other.
    """
    files = schemas.join(data_files(listing).select("relative_path", "last_modified"), "relative_path").select(
        F.lower(first_segment("relative_path")).alias("table_name"), "last_modified",
        F.filter("columns", lambda c: c["name"].isNotNull() & c["type"].isNotNull()).alias("columns"),
    )
    # One entry for each column of a file, however often the file names it.
    named = files.withColumn("names", F.array_distinct(F.transform("columns", lambda c: F.lower(c["name"]))))
    column = F.explode("names").alias("column_name")
    own_types = F.array_distinct(F.transform(F.filter("columns", lambda c: F.lower(c["name"]) == F.col("column_name")), lambda c: c["type"]))
    held = named.select("table_name", "last_modified", "columns", column).select("table_name", "column_name", "last_modified", own_types.alias("own_types"))
    columns = held.groupBy("table_name", "column_name").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("own_types")))).alias("types"),
        F.count(F.lit(1)).alias("column_files"), F.min("last_modified").alias("first_seen"), F.max("last_modified").alias("last_seen"),
    )
    counted = files.groupBy("table_name").agg(F.count(F.lit(1)).alias("table_files"))
    widens = F.size(F.array_except("types", F.array(F.lit("int"), F.lit("bigint")))) == 0
    return columns.join(counted, "table_name").select(
        "table_name", "column_name", "types", "table_files", "column_files", "first_seen", "last_seen",
        ((F.size("types") > 1) & ~widens).alias("conflict"),
    )
