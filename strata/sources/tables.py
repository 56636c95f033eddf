"""Readers for the stored tables of the brewery directory.

Tables are Parquet; callers pass the folder that holds them.  Reads name only
the columns a job needs, so Spark prunes the scan to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.schema import LOAD, RAW_COLUMNS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def brewery_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw snapshot rows of every stored load: 16 source, 2 audit columns, load_id."""
    return read_table(spark, data_dir, "brewery_loads").select(*RAW_COLUMNS)


def feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_responses")


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_log")


def brewery_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "brewery_types")


def declared_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "declared_fields")


def load_ids(df: DataFrame, column: str = LOAD) -> list[int]:
    """Sorted distinct load ids of ``df``: one number per daily load."""
    return sorted(r[0] for r in df.select(column).distinct().where(F.col(column).isNotNull()).collect())


def latest_load_id(df: DataFrame, column: str = LOAD) -> int | None:
    """Highest load id of ``df`` (one small aggregate over one column)."""
    return df.agg(F.max(column)).first()[0]


def rows_of_load(df: DataFrame, load_id: int | None = None, column: str = LOAD) -> DataFrame:
    """Rows of load ``load_id`` (default: the highest); the filter reaches the scan."""
    if load_id is None:
        load_id = latest_load_id(df, column)
    if load_id is None:
        return df.limit(0)
    return df.where(F.col(column) == F.lit(load_id))
