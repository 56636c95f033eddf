"""Streaming reads of stored tables and a helper to run a query to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed to the shared
    folder) unless the session already chose a state store: deduplication and
    per-load state grow with the data and must not live on the JVM heap."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", DEFAULT_STATE_STORE) == DEFAULT_STATE_STORE:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Stream the Parquet files of a table folder as they appear.

    The file source watches folders; a table stored as a single file is
    addressed by a glob that matches exactly that file.
    """
    if _is_file(spark, path):
        head, tail = path.rstrip("/").rsplit("/", 1)
        path = f"{head}/{tail[:-1]}[{tail[-1]}]"
    return spark.readStream.schema(schema).parquet(path)


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``
    so a rerun starts after the last committed batch."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
