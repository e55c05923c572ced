"""Raw tables: append-only changelogs stored as Parquet under one folder each.

Layout of a raw table at ``<path>``::

    <path>/_schema/           the table's states (one JSON text row each); the newest counts
    <path>/_registered/       names under which Spark's catalog knows the table
    <path>/_batch=<n>/        rows appended by load batch n
    <path>/_loaded/           which landed files each load batch read
    <path>/_checkpoint/       which landed files the loads have seen

A state holds the schema, the time it last changed, the folder of the rows and that of the record of loads.  Rebuilt
or purged rows are written to a folder of their own, and one new state then switches to them: readers see all old or
all new rows, and loads go on from the files that the new rows came from.  Merged files are written as a further batch
with a negative number beside the small ones; a state names the merged batches that count and, by number and size,
the files that they replace.

Every batch folder is written with ``overwrite``, so replaying a batch after a
crash never duplicates rows.  Folders starting with '_' and without '=' are
invisible to Spark's Parquet reader, so the table reads as its batches only.
Only Spark APIs touch storage, so any Hadoop-compatible file system works.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

BATCH_COLUMN = "_batch"
SOURCE_FILE_COLUMN = "_source_file"
LOAD_COLUMNS = (BATCH_COLUMN, SOURCE_FILE_COLUMN)


class SchemaConflict(ValueError):
    """A landed column's type cannot be read under the stored type."""


@dataclass(frozen=True)
class Replaced:
    """Files that a merged batch replaces: of older batches up to ``last``, below or above a size in bytes."""

    merged: int
    last: int
    below: int
    above: int


@dataclass(frozen=True)
class TableState:
    """What a raw table holds: rows under ``data`` with a schema, loaded as the records under ``loads`` say.

    ``merged`` lists the merged batches in use; None means that files were never merged, so all of them count.
    ``purged`` is the folder that names purged keys, and ``purged_rows`` the number of rows that purges removed.
    """

    version: int
    changed_at: str | None
    schema: T.StructType
    data: str
    loads: str
    merged: tuple[int, ...] | None = None
    replaced: tuple[Replaced, ...] = ()
    purged: str | None = None
    purged_rows: int = 0

    @property
    def checkpoint(self) -> str:
        return f"{self.loads}/_checkpoint"


def files_in_use(state: TableState, path: str = "_metadata.file_path", size: str = "_metadata.file_size") -> str:
    """The SQL condition that a file of the table counts.  Over a file's metadata alone, so Spark skips the others unread."""
    if state.merged is None:
        return "true"
    batch = f"CAST(substring_index(substring_index({path}, '/{BATCH_COLUMN}=', -1), '/', 1) AS BIGINT)"
    known = f"(NOT contains({path}, '/{BATCH_COLUMN}=-') OR {batch} IN ({', '.join(map(str, state.merged)) or 'NULL'}))"
    gone = [f"NOT (({size} < {r.below} OR {size} > {r.above}) AND {batch} > {r.merged} AND {batch} <= {r.last})" for r in state.replaced]
    return " AND ".join([known, *gone])


def utc_text(at: datetime | str | None = None) -> str:
    """A UTC wall-clock time as text; now, if none is given."""
    at = datetime.now(timezone.utc).replace(tzinfo=None) if at is None else at
    return at.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(at, datetime) else at


def state_of(path: str, text: str) -> TableState:
    """A state from its JSON text; folders are relative to the table's."""
    stored, root = json.loads(text), path.rstrip("/")
    folder = lambda name: f"{root}/{name}" if name else root
    return TableState(
        stored["version"],
        stored.get("at"),
        T.StructType.fromJson(stored["schema"]),
        folder(stored.get("data")),
        folder(stored.get("loads", stored.get("data"))),
        None if stored.get("merged") is None else tuple(stored["merged"]),
        tuple(Replaced(*r) for r in stored.get("replaced", ())),
        stored.get("purged") and folder(stored["purged"]),
        stored.get("purged_rows", 0),
    )


def read_state(spark: SparkSession, path: str) -> TableState | None:
    """The newest state of a raw table, or None if the table does not exist."""
    try:
        texts = [r[0] for r in spark.read.text(f"{path.rstrip('/')}/_schema").collect()]
    except AnalysisException:
        return None
    return max((state_of(path, t) for t in texts), key=lambda s: s.version, default=None)


def add_state(spark: SparkSession, path: str, state: TableState) -> None:
    """Add ``state`` as the newest one beside earlier ones, so that a stop midway leaves the last one in force."""
    last, root = read_state(spark, path), path.rstrip("/")
    name = lambda folder: folder and folder[len(root) + 1 :]
    text = json.dumps(
        {
            "version": last.version + 1 if last else 1,
            "at": state.changed_at,
            "schema": state.schema.jsonValue(),
            "data": name(state.data),
            "loads": name(state.loads),
            "merged": state.merged,
            "replaced": [(r.merged, r.last, r.below, r.above) for r in state.replaced],
            "purged": name(state.purged),
            "purged_rows": state.purged_rows,
        }
    )
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("append").text(f"{root}/_schema")


def write_state(spark: SparkSession, path: str, schema: T.StructType, at: datetime | str | None = None, data: str | None = None) -> None:
    """Note a new schema.  ``data`` names a new folder below the table's for all rows and the record of their loads."""
    root = path.rstrip("/")
    state = read_state(spark, path) or TableState(0, None, schema, root, root)
    if data is not None:
        state = TableState(0, None, schema, f"{root}/{data}", f"{root}/{data}", purged=state.purged)
    add_state(spark, path, replace(state, schema=schema, changed_at=utc_text(at)))


def read_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """The stored schema of a raw table, or None if the table does not exist."""
    state = read_state(spark, path)
    return state and state.schema


def create_raw_table(spark: SparkSession, path: str, schema: T.StructType, at: datetime | str | None = None) -> bool:
    """Create an empty raw table with lower-cased column names.

    Returns False, creating nothing, when the table already exists.
    """
    if read_state(spark, path) is not None:
        return False
    write_state(spark, path, T.StructType([T.StructField(f.name.lower(), f.dataType, True) for f in schema.fields]), at)
    return True


def read_raw_table(spark: SparkSession, path: str, with_load_columns: bool = False) -> DataFrame:
    """Read a raw table under its stored schema.

    Columns added after a file was loaded read as NULL for that file's rows.
    """
    state = read_state(spark, path)
    if state is None:
        raise FileNotFoundError(f"no raw table at {path}")
    full = T.StructType(
        list(state.schema.fields)
        + [T.StructField(SOURCE_FILE_COLUMN, T.StringType(), True), T.StructField(BATCH_COLUMN, T.LongType(), True)]
    )
    df = spark.read.schema(full).parquet(state.data)
    if state.merged is not None:
        df = df.where(files_in_use(state))
    return df if with_load_columns else df.drop(*LOAD_COLUMNS)


def _registered_path(path: str) -> str:
    return f"{path.rstrip('/')}/_registered"


def registrations(spark: SparkSession, path: str) -> list[str]:
    """The names under which the table has been registered in Spark's catalog."""
    try:
        return sorted({r[0] for r in spark.read.text(_registered_path(path)).collect()})
    except AnalysisException:
        return []


def _files_table(name: str) -> str:
    """The catalog table of the files behind the view ``name``."""
    return f"{name[:-1]}__files`" if name.endswith("`") else f"{name}__files"


def show_in_catalog(spark: SparkSession, name: str, state: TableState) -> None:
    """Make the catalog view ``name`` read the table's present files under its present schema.

    The view chooses the files in use from a catalog table of all files.  Spark cannot change that table's types
    or folder, so where they change it is created anew; that touches no file.
    """
    files, comment = _files_table(name), f"state {state.version}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in state.schema.fields)
    shape = hashlib.sha256(f"{state.data} {columns}".encode()).hexdigest()
    if spark.catalog.tableExists(files) and spark.catalog.getTable(files).description != shape:
        spark.sql(f"DROP TABLE {files}")
    if spark.catalog.tableExists(files):
        spark.catalog.refreshTable(files)
    else:
        spark.sql(f"CREATE TABLE {files} ({columns}) USING parquet OPTIONS (recursiveFileLookup 'true') COMMENT '{shape}' LOCATION '{state.data}'")
    if not spark.catalog.tableExists(name) or spark.catalog.getTable(name).description != comment:
        kept = ", ".join(f"`{f.name}`" for f in state.schema.fields)
        spark.sql(f"CREATE OR REPLACE VIEW {name} COMMENT '{comment}' AS SELECT {kept} FROM {files} WHERE {files_in_use(state)}")


def show_registered(spark: SparkSession, names: Sequence[str], state: TableState) -> None:
    """Bring those of the registered ``names`` that this session's catalog knows up to ``state``."""
    for name in names:
        if spark.catalog.tableExists(name):
            show_in_catalog(spark, name, state)


def register_raw_table(spark: SparkSession, path: str, name: str) -> None:
    """Register the table as ``name`` (``database.table``); every later load keeps the registration right."""
    state = read_state(spark, path)
    if state is None:
        raise FileNotFoundError(f"no raw table at {path}")
    if name not in registrations(spark, path):
        spark.createDataFrame([(name,)], "value string").coalesce(1).write.mode("append").text(_registered_path(path))
    show_in_catalog(spark, name, state)


# Types a Parquet column can be read as, under Spark's vectorized reader,
# without loss: the stored type (key) accepts files holding any listed type.
_WIDENS = {
    T.LongType(): (T.IntegerType(), T.ShortType(), T.ByteType()),
    T.IntegerType(): (T.ShortType(), T.ByteType()),
    T.DoubleType(): (T.FloatType(), T.IntegerType()),
}


def _wider(stored: T.DataType, landed: T.DataType) -> T.DataType | None:
    """The type to store when files hold ``landed`` and the table ``stored``."""
    if stored == landed:
        return stored
    if landed in _WIDENS.get(stored, ()):
        return stored
    if stored in _WIDENS.get(landed, ()):
        return landed
    if isinstance(stored, T.DecimalType) and isinstance(landed, T.DecimalType):
        if stored.scale == landed.scale:
            return stored if stored.precision >= landed.precision else landed
    return None


def fold_schema(stored: T.StructType, landed: T.StructType, table: str = "") -> T.StructType:
    """Widen ``stored`` to read ``landed`` files: add new columns at the end and
    widen compatible types.  Names match ignoring case.  Raises
    :class:`SchemaConflict` when a type cannot be read under the stored one."""
    fields = list(stored.fields)
    index = {f.name.lower(): i for i, f in enumerate(fields)}
    for f in landed.fields:
        key = f.name.lower()
        if key not in index:
            index[key] = len(fields)
            fields.append(T.StructField(key, f.dataType, True))
            continue
        current = fields[index[key]]
        wider = _wider(current.dataType, f.dataType)
        if wider is None:
            raise SchemaConflict(
                f"table {table or '?'}: column {key} is {current.dataType.simpleString()} "
                f"but landed files hold {f.dataType.simpleString()}"
            )
        fields[index[key]] = T.StructField(current.name, wider, True)
    return T.StructType(fields)


def loaded_path(loads: str) -> str:
    return f"{loads.rstrip('/')}/_loaded"


def loaded_files(spark: SparkSession, path: str) -> DataFrame:
    """Distinct landed-file paths the table's load batches have read."""
    state = read_state(spark, path)
    try:
        return spark.read.parquet(loaded_path(state.loads if state else path)).select(SOURCE_FILE_COLUMN).distinct()
    except AnalysisException:
        return spark.createDataFrame([], f"{SOURCE_FILE_COLUMN} string")
