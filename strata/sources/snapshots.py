"""Versioned Parquet tables: each version is an immutable folder.

Layout::

    <table>/<version_column>=<N>/            one version, optionally partitioned
    <table>/<version_column>=<N>/_snapshot.json   schema, partitioning, commit time
    <table>/_staging-<id>/                   a write in progress (ignored by readers)

A version is written into a staging folder and published by one folder
rename, so a failed write never leaves a partial version and every earlier
version stays readable.  The schema is saved with the version and used when
reading it back, so partition values keep their type and text ('007' stays a
string) and an empty version still has its columns.  Because versions are
``name=value`` folders, ``spark.read.parquet(<table>)`` also reads the whole
table with the version as a column.  One writer per table is assumed.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

META = "_snapshot.json"

# Rows one task of a partitioned write takes, and so the most that one of its
# files holds; partition values with more rows are split over several tasks.
ROWS_PER_FILE = 500_000


class SnapshotError(RuntimeError):
    """A version is missing, or cannot be stored."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_versions(spark: SparkSession, table: str, version_column: str = "version") -> list[int]:
    """Published versions of ``table``, ascending (empty when the table does not exist)."""
    fs, p = _fs(spark, table)
    if not fs.exists(p):
        return []
    out = []
    prefix = f"{version_column}="
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            try:
                out.append(int(name[len(prefix):]))
            except ValueError:
                continue
    return sorted(out)


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_text(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def spread_by_partition(
    df: DataFrame, partition_by: Sequence[str], rows_per_file: int = ROWS_PER_FILE, n_rows: int | None = None
) -> DataFrame:
    """Cluster rows by their partition values for a partitioned write, in tasks of about equal size.

    Tasks take ranges over the hash of the partition values and then over that of
    the whole row, so a value held by many rows is written by several tasks
    and small ones mostly go whole to one task (one file per folder).  The number
    of tasks follows the rows, never less than the cluster's cores.  Rows are only
    counted if their number (``n_rows``) is not given.
    """
    n_rows = df.count() if n_rows is None else n_rows
    n_tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(n_rows / rows_per_file))
    plain = [f.name for f in df.schema.fields if isinstance(f.dataType, T.AtomicType)]
    return df.repartitionByRange(n_tasks, F.xxhash64(*partition_by), F.xxhash64(*plain))


def evolve_schema(df: DataFrame, previous: T.StructType) -> DataFrame:
    """Align ``df`` with the schema of the previous version (schema merge on write).

    Columns of ``previous`` keep their order and type; those ``df`` omits are
    kept as NULL; columns new in ``df`` are appended.  A column whose type
    changed is an error (a union would silently coerce it).
    """
    current = {f.name: f.dataType for f in df.schema.fields}
    clashes = [f.name for f in previous.fields if f.name in current and current[f.name] != f.dataType]
    if clashes:
        raise SnapshotError(f"columns change type: {', '.join(clashes)}")
    known = {f.name for f in previous.fields}
    cols = [F.col(f.name) if f.name in current else F.lit(None).cast(f.dataType).alias(f.name) for f in previous.fields]
    cols += [F.col(f.name) for f in df.schema.fields if f.name not in known]
    return df.select(*cols)


def write_version(
    df: DataFrame,
    table: str,
    version: int | None = None,
    version_column: str = "version",
    partition_by: Sequence[str] = (),
    num_files: int | None = None,
    skip_empty: bool = True,
    extra: dict | None = None,
    merge_schema: bool = False,
    rows_per_file: int = ROWS_PER_FILE,
    n_rows: int | None = None,
) -> int | None:
    """Store ``df`` as a new version of ``table`` and return its number.

    ``version`` defaults to one more than the highest stored (1 for a new
    table) and must not be stored yet.  With ``skip_empty`` an empty ``df`` stores
    nothing and returns None.  ``num_files`` fixes the number of output files;
    otherwise a partitioned write is spread by ``spread_by_partition``, with at
    most about ``rows_per_file`` rows in a file; a caller that knows the number of
    rows saves it a count with ``n_rows``.  The row count that is stored is observed
    during the write itself.  ``extra`` is saved in the version's metadata.  With
    ``merge_schema`` the rows are first aligned with the newest stored version's
    schema by ``evolve_schema``.
    """
    spark = df.sparkSession
    existing = list_versions(spark, table, version_column)
    if merge_schema and existing:
        previous = T.StructType.fromJson(version_meta(spark, table, existing[-1], version_column)["schema"])
        df = evolve_schema(df, previous)
    top = existing[-1] if existing else 0
    if version is None:
        version = top + 1
    if version in existing:
        raise SnapshotError(f"version {version} of {table} is already stored")
    staging = f"{table.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    fs, staging_path = _fs(spark, staging)
    try:
        out = df
        if num_files:
            out = out.repartition(num_files)
        elif partition_by:
            out = spread_by_partition(out, partition_by, rows_per_file, n_rows)
        observed = Observation(f"rows-{uuid.uuid4().hex}")
        out = out.observe(observed, F.count(F.lit(1)).alias("rows"))
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(staging)
        n_rows = observed.get["rows"]
        if n_rows == 0 and skip_empty:
            fs.delete(staging_path, True)
            return None
        meta = {
            "version": version,
            "schema": df.schema.jsonValue(),
            "partition_by": list(partition_by),
            "committed_at": datetime.now(timezone.utc).isoformat(),
            "rows": n_rows,
            "extra": extra or {},
        }
        _write_text(spark, f"{staging}/{META}", json.dumps(meta))
        target = _path(spark, f"{table.rstrip('/')}/{version_column}={version}")
        if fs.exists(target) or not fs.rename(staging_path, target):
            raise SnapshotError(f"could not publish version {version} of {table}")
    except BaseException:
        if fs.exists(staging_path):
            fs.delete(staging_path, True)
        raise
    return version


def version_meta(spark: SparkSession, table: str, version: int, version_column: str = "version") -> dict:
    path = f"{table.rstrip('/')}/{version_column}={version}/{META}"
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        raise SnapshotError(f"version {version} of {table} is not stored")
    return json.loads(_read_text(spark, path))


def read_version(
    spark: SparkSession, table: str, version: int | None = None, version_column: str = "version"
) -> DataFrame:
    """Read one version (default: the newest) with its saved schema and column order.

    A missing table or version is an error, never an empty result.
    """
    if version is None:
        versions = list_versions(spark, table, version_column)
        if not versions:
            raise SnapshotError(f"{table} has no stored version")
        version = versions[-1]
    meta = version_meta(spark, table, version, version_column)
    schema = T.StructType.fromJson(meta["schema"])
    folder = f"{table.rstrip('/')}/{version_column}={version}"
    reader = spark.read.schema(schema)
    if meta["partition_by"]:
        reader = reader.option("basePath", folder)
    return reader.parquet(folder).select(*schema.fieldNames())


def read_all(spark: SparkSession, table: str, version_column: str = "version") -> DataFrame:
    """Every stored version at once, with the version number as a column.

    Filters on the version column prune whole version folders.
    """
    versions = list_versions(spark, table, version_column)
    if not versions:
        raise SnapshotError(f"{table} has no stored version")
    meta = version_meta(spark, table, versions[-1], version_column)
    schema = T.StructType.fromJson(meta["schema"]).add(version_column, T.LongType())
    return spark.read.schema(schema).option("basePath", table).parquet(table)


def discard_versions(spark: SparkSession, table: str, made: list[int]) -> None:
    """Remove the versions of ``table`` listed in ``made``, which the running job stored itself."""
    for old in made:
        fs, path = _fs(spark, f"{table.rstrip('/')}/version={old}")
        fs.delete(path, True)


def replace_version(df: DataFrame, table: str, made: list[int], **options) -> int:
    """Store ``df`` as the newest version and discard the ones listed in ``made``.

    ``made`` lists the versions that the running job stored itself, and is left
    with the new one.  Only these are ever removed, and only once the new version
    is published, so a failed write keeps the table as it was.
    """
    version = write_version(df, table, skip_empty=False, **options)
    discard_versions(df.sparkSession, table, made)
    made[:] = [version]
    return version


def version_sizes(spark: SparkSession, table: str, version_column: str = "version") -> DataFrame:
    """Rows, data files and their bytes of every stored version.

    Names and sizes come from listing the folders and rows from the files'
    footers; no data is read.  Schema notes, markers and unfinished writes don't count.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(table)
    number = F.regexp_extract("path", f"/{version_column}=(-?[0-9]+)/", 1).cast("bigint")
    sizes = files.select(number.alias(version_column), "length").groupBy(version_column).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("n_bytes")
    )
    rows = read_all(spark, table, version_column).groupBy(version_column).agg(F.count(F.lit(1)).alias("n_rows"))
    return sizes.join(rows, version_column, "left").select(
        version_column, F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "n_files", "n_bytes"
    )


def restore(spark: SparkSession, table: str, version: int, version_column: str = "version", new_version: int | None = None) -> int:
    """Make ``version`` current again by storing its rows as a new version."""
    meta = version_meta(spark, table, version, version_column)
    rows = read_version(spark, table, version, version_column)
    out = write_version(
        rows, table, new_version, version_column, meta["partition_by"], skip_empty=False,
        extra={"restored_from": version},
    )
    return out
