"""Storing job results as versioned parquet tables on shared storage.

A table lives in one folder. Every full replacement writes a complete new
version below it (``v=<version>``) and only then appends a commit record to
``_commits``; readers open the newest committed version. A replacement that
fails half-way therefore leaves the previous contents readable, and a table is
never overwritten while a plan still reads it. An edit of some rows writes only
the files that held them anew; the other files belong to both versions.
Append-only tables (such as the audit table) instead keep one folder per load
and the range of its keys, so that a later load is only compared with the
loads whose keys it may repeat.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_COMMIT_SCHEMA = "version string, rows bigint, upto bigint, listed boolean"


def _commits(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(_COMMIT_SCHEMA).json(f"{location}/_commits")


def current_commit(spark: SparkSession, location: str):
    """Newest commit record of the table, or None: `version`, `rows`, `upto`, and
    `listed`, which is true if the version's files are listed below `_files`."""
    try:
        return (
            _commits(spark, location)
            .agg(F.max_by(F.struct("version", "rows", "upto", "listed"), "version").alias("c"))
            .first()["c"]
        )
    except AnalysisException:
        return None


def current_version(spark: SparkSession, location: str) -> str | None:
    """Newest committed version of the table at ``location``, or None."""
    commit = current_commit(spark, location)
    return None if commit is None else commit["version"]


def _new_version() -> str:
    return f"{time.time_ns():020d}"


def _commit(
    spark: SparkSession, location: str, version: str, rows: int, upto: int | None, listed: bool = False
) -> None:
    spark.createDataFrame([(version, rows, upto, listed)], _COMMIT_SCHEMA).coalesce(1).write.mode(
        "append"
    ).json(f"{location}/_commits")


def _path(address: str) -> str:
    """One way to write a file's path, of the two in which Spark names local files."""
    return unquote(address).replace("file:///", "file:/")


#: Folder column that keeps apart the rows of different files.
_GROUP = "_file_group"


def _write(df: DataFrame, target: str, files_per: str | None) -> list[str]:
    """Write ``df`` and return its files; each holds one value of ``files_per`` if that is given.

    Without any row there is still one file, which tells the columns.
    """
    if files_per:
        named = df.withColumn(_GROUP, F.coalesce(F.col(files_per).cast("string"), F.lit("none")))
        named.hint("rebalance", _GROUP).write.partitionBy(_GROUP).parquet(target)
    else:
        df.write.parquet(target)
    files = df.sparkSession.read.schema(df.schema).parquet(target).inputFiles()
    if not files:
        return _write(df.limit(0), f"{target}/none", None)
    return [_path(path) for path in files]


def _list_files(spark: SparkSession, location: str, version: str, files: dict[str, set[str]]) -> None:
    """Record which files make up each table of a version; a location's only table has the name ''."""
    rows = [(name, path) for name in files for path in sorted(files[name])]
    spark.createDataFrame(rows, "name string, path string").coalesce(1).write.parquet(f"{location}/_files/v={version}")


def replace_table(
    df: DataFrame,
    location: str,
    upto: int | None = None,
    partition_by: str | None = None,
    check: Callable[[DataFrame], bool] | None = None,
) -> str | None:
    """Write ``df`` as the new contents of the table at ``location``.

    The rows are written completely before the commit record makes them
    current. ``upto`` is kept in the commit record for tables that summarise
    a sequence of inputs (such as the micro-batches of a stream). Rows with
    one value of ``partition_by`` share a folder. Returns the new version.

    ``check`` gets the rows as written. If it returns False, they do not become
    current, the previous version stays, and the result is None.
    """
    spark = df.sparkSession
    version = _new_version()
    target = f"{location}/v={version}"
    df.write.mode("errorifexists").parquet(target, partitionBy=partition_by)
    written = spark.read.schema(df.schema).parquet(target)
    if check and not check(written):
        return None
    _commit(spark, location, version, written.count(), upto)
    return version


def replace_tables(
    tables: dict[str, DataFrame],
    location: str,
    upto: int | None = None,
    check: Callable[[dict[str, int]], None] | None = None,
) -> str:
    """Write several tables as one new version that becomes current all at once.

    ``check`` gets the rows written by table name and raises to keep the
    previous version. Returns the new version.
    """
    spark = next(iter(tables.values())).sparkSession
    version = _new_version()
    rows = {}
    for name, df in tables.items():
        target = f"{location}/v={version}/{name}"
        df.write.mode("errorifexists").parquet(target)
        rows[name] = spark.read.parquet(target).count()
    if check:
        check(rows)
    _commit(spark, location, version, sum(rows.values()), upto)
    return version


def _current_path(spark: SparkSession, location: str) -> str:
    version = current_version(spark, location)
    if version is None:
        raise FileNotFoundError(f"no committed table at {location}")
    return f"{location}/v={version}"


def read_current(
    spark: SparkSession, location: str, schema: StructType | None = None, name: str = ""
) -> DataFrame:
    """The committed contents of the table at ``location``, under ``schema`` if given.

    With ``name``, those of one of several tables that were committed together.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    commit = current_commit(spark, location)
    if commit and commit["listed"]:
        listed = spark.read.parquet(f"{location}/_files/v={commit['version']}").where(F.col("name") == name)
        return reader.parquet(*[r["path"] for r in listed.collect()])
    return reader.parquet(f"{_current_path(spark, location)}/{name}".rstrip("/"))


def file_paths(rows: DataFrame) -> list[str]:
    """The files that hold ``rows`` of a table read from files."""
    found = rows.select(F.col("_metadata.file_path").alias("path")).distinct().collect()
    return sorted(_path(r["path"]) for r in found)


def create_grouped(df: DataFrame, location: str, files_per: str) -> None:
    """Store ``df`` in files that hold one value of ``files_per`` each, ready for ``edit_table``."""
    spark, version = df.sparkSession, _new_version()
    files = _write(df, f"{location}/v={version}", files_per)
    _list_files(spark, location, version, {"": set(files)})
    _commit(spark, location, version, spark.read.parquet(*files).count(), None, listed=True)


Edit = Callable[[DataFrame], DataFrame]


def _rewrite(
    table: DataFrame, affected: DataFrame, edit: Edit, target: str, order_by: Sequence[str] = (), files_per: str | None = None
) -> tuple[list[str], set[str], int]:
    """Write the files that hold ``affected`` rows anew, below ``target``.

    Returns the files replaced, all files of the table afterwards, and by how many rows it grew.
    """
    replaced = file_paths(affected)
    read = table.sparkSession.read.schema(table.schema)
    held = read.parquet(*replaced) if replaced else table.limit(0)
    rows = edit(held).select(table.columns)
    if order_by:
        rows = rows.repartitionByRange(max(1, len(replaced)), *order_by).sortWithinPartitions(*order_by)
    written = _write(rows, target, files_per)
    others = {_path(path) for path in table.inputFiles()} - set(replaced)
    return replaced, others | set(written), read.parquet(*written).count() - held.count()


def _commit_edit(spark: SparkSession, location: str, before, version: str, files: dict[str, set[str]], more: int) -> None:
    _list_files(spark, location, version, files)
    if current_version(spark, location) != before["version"]:
        raise RuntimeError(f"the table at {location} was changed during the edit")
    _commit(spark, location, version, before["rows"] + more, before["upto"], listed=True)


def edit_table(
    spark: SparkSession,
    location: str,
    affected: Column,
    edit: Edit,
    order_by: Sequence[str] = (),
    files_per: str | None = None,
    also: dict[str, DataFrame] | None = None,
) -> list[str]:
    """Change rows of a stored table, writing only the files anew that hold some of them.

    ``edit`` gets all rows of the files in which ``affected`` is true for at
    least one row, and returns what is to stand there instead. The new version
    consists of the files written for these rows and of all other files as
    they are; it becomes current with its commit record, so an edit that
    fails leaves the table as it was. With ``order_by`` the new files hold
    ranges of these columns, and with ``files_per`` one value of that column
    each, so that later edits find their rows together. Rows in ``also`` are
    added to the named side tables with the same commit (see ``read_side``).

    Statistics in the files let Spark skip most of them while it looks for
    affected rows. The driver handles the names of files, never rows. Returns
    the files that were replaced; if there are none, nothing is written unless
    ``also`` is given. If another writer committed meanwhile, a RuntimeError
    leaves its version current.
    """
    before, table = current_commit(spark, location), read_current(spark, location)
    hit = table.where(affected)
    if not also and hit.isEmpty():
        return []
    version = _new_version()
    replaced, files, more = _rewrite(table, hit, edit, f"{location}/v={version}", order_by, files_per)
    for name, rows in (also or {}).items():
        rows.write.parquet(f"{location}/{name}/v={version}")
    _commit_edit(spark, location, before, version, {"": files}, more)
    return replaced


def edit_tables(
    spark: SparkSession,
    location: str,
    edits: dict[str, tuple[Edit, Edit]],
    check: Callable[[dict[str, int]], None] | None = None,
) -> dict[str, list[str]]:
    """Edit tables that were committed together, all with one new commit record.

    For each table of the location, the first function picks the affected rows
    and the second does what ``edit`` does in :func:`edit_table`. Picked rows
    keep the column ``_metadata``, by which their files are found. ``check``
    gets by how many rows each table grew, and raises to leave all tables as
    they were. Returns the replaced files by table.
    """
    before, version = current_commit(spark, location), _new_version()
    replaced, files, grown = {}, {}, {}
    for name, (pick, edit) in edits.items():
        table = read_current_of(spark, location, name)
        picked = pick(table.select("*", "_metadata"))
        replaced[name], files[name], grown[name] = _rewrite(table, picked, edit, f"{location}/v={version}/{name}")
    if check:
        check(grown)
    _commit_edit(spark, location, before, version, files, sum(grown.values()))
    return replaced


def read_side(spark: SparkSession, location: str, name: str) -> DataFrame | None:
    """All rows that committed edits added to a side table; None before the first."""
    try:
        stored = spark.read.option("basePath", f"{location}/{name}").parquet(f"{location}/{name}")
    except AnalysisException:
        return None
    versions = _commits(spark, location).select(F.col("version").cast("decimal(20,0)").alias("v"))
    return stored.withColumn("v", F.col("v").cast("decimal(20,0)")).join(F.broadcast(versions), "v", "left_semi").drop("v")


def read_current_of(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The committed contents of one of the tables that ``replace_tables`` wrote."""
    return read_current(spark, location, name=name)


def create_if_absent(df: DataFrame, location: str) -> bool:
    """Store ``df`` at ``location`` unless a table exists there already.

    Returns True when the table was created.
    """
    if current_version(df.sparkSession, location) is not None:
        return False
    replace_table(df, location)
    return True


_LOAD_SCHEMA = "load string, low bigint, high bigint"


def _loads(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(_LOAD_SCHEMA).json(f"{location}/_loads")


def _record_load(spark: SparkSession, location: str, load: str, low: int | None, high: int | None) -> None:
    record = spark.createDataFrame([(load, low, high)], _LOAD_SCHEMA)
    record.coalesce(1).write.mode("append").json(f"{location}/_loads")


def _read_loads(spark: SparkSession, location: str, loads: DataFrame) -> DataFrame | None:
    """The rows of some loads, of which the driver knows one record each; None without a load."""
    folders = sorted({f"{location}/data/load={r['load']}" for r in loads.select("load").collect()})
    return spark.read.parquet(*folders) if folders else None


def read_appendable(spark: SparkSession, location: str) -> DataFrame:
    """All rows of an append-only table."""
    return _read_loads(spark, location, _loads(spark, location))


def create_appendable_if_absent(spark: SparkSession, schema, location: str) -> bool:
    """Create an empty append-only table with ``schema`` unless it exists."""
    try:
        _loads(spark, location).schema
        return False
    except AnalysisException:
        load = _new_version()
        spark.createDataFrame([], schema).write.parquet(f"{location}/data/load={load}")
        _record_load(spark, location, load, None, None)
        return True


def append_new_keys(df: DataFrame, location: str, key: str, given: DataFrame | None = None) -> None:
    """Append the rows of ``df`` whose whole-number ``key`` the table does not hold yet.

    ``df`` must hold one row per key. Loading the same rows twice adds
    nothing, so a retried load is harmless; rows count once their load is
    recorded. Only loads whose keys overlap with the range of the new ones are
    read, and of those only the keys. The range is taken from ``given``, which
    may hold further rows, where ``df`` itself is costly to compute.
    """
    spark = df.sparkSession
    low, high = (df if given is None else given).agg(F.min(key), F.max(key)).first()
    if low is None:
        return
    overlapping = _loads(spark, location).where((F.col("low") <= high) & (F.col("high") >= low))
    stored = _read_loads(spark, location, overlapping)
    if stored is not None:
        df = df.join(stored.where(F.col(key).between(low, high)).select(key), key, "left_anti")
    load, added = _new_version(), Observation()
    df.observe(added, F.min(key).alias("low"), F.max(key).alias("high")).write.parquet(f"{location}/data/load={load}")
    if added.get["low"] is not None:
        _record_load(spark, location, load, added.get["low"], added.get["high"])
