"""Structured Streaming jobs over the raw snapshot rows and the fetched responses.

Each job keeps its progress and state in a checkpoint folder under ``root``;
rerunning it with the same ``root`` resumes after the last committed batch.
State lives in the streaming state store (RocksDB), results in stored tables:
append-only results go to a file sink (exactly once through its commit log),
per-key results are rewritten per batch as a new table version from the
query's complete output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import invalid_key
from strata.operators.quality import QualityError
from strata.operators.summary import build_gold
from strata.plans.layers import build_silver
from strata.schema import ATTEMPT_KEYS, LOAD, LOCATION_COLUMNS, PAGE_KEYS, RAW_COLUMNS, RAW_SCHEMA
from strata.sources import feed as FD
from strata.sources import snapshots as SN
from strata.sources.tables import brewery_loads, declared_fields, read_table, rows_of_load
from strata.streaming.sources import run_to_end, stream_table, use_rocksdb_state
from strata.workdir import new_work_dir


def _root(spark, root, name):
    return root.rstrip("/") if root else new_work_dir(spark, name)


def _store_each_batch(table: str):
    """foreachBatch handler storing a complete-mode result as the next table version."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        SN.write_version(batch, table, skip_empty=False, extra={"batch_id": batch_id})
    return handle


def _complete_to_table(result: DataFrame, table: str, checkpoint: str) -> DataFrame:
    writer = result.writeStream.outputMode("complete").foreachBatch(_store_each_batch(table))
    run_to_end(writer, checkpoint)
    return SN.read_version(result.sparkSession, table)


def _raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, f"{data_dir.rstrip('/')}/brewery_loads.parquet", RAW_SCHEMA).select(*RAW_COLUMNS)


def load_monitor(rows: DataFrame, root: str) -> DataFrame:
    """Running quality counts per load from a stream of raw rows.

    Three small streaming queries share the source: plain counts, distinct
    rows (deduplicate, then count) and distinct ids.  Their per-load results
    are joined at the end.  A late row always updates its own load's counts.
    """
    counts = rows.groupBy(LOAD).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(invalid_key()).alias("n_invalid"),
        F.max("line_created_at").alias("last_row_at"),
    )
    distinct_rows = rows.dropDuplicates(RAW_COLUMNS).groupBy(LOAD).agg(F.count(F.lit(1)).alias("n_distinct"))
    distinct_ids = (
        rows.where(F.col("id").isNotNull())
        .dropDuplicates([LOAD, "id"])
        .groupBy(LOAD)
        .agg(F.count(F.lit(1)).alias("n_ids"))
    )
    a = _complete_to_table(counts, f"{root}/counts", f"{root}/_checkpoints/counts")
    b = _complete_to_table(distinct_rows, f"{root}/distinct_rows", f"{root}/_checkpoints/distinct_rows")
    c = _complete_to_table(distinct_ids, f"{root}/distinct_ids", f"{root}/_checkpoints/distinct_ids")
    joined = a.join(b, LOAD, "left").join(c, LOAD, "left")
    return joined.select(
        LOAD,
        "n_rows",
        F.coalesce("n_ids", F.lit(0)).alias("n_ids"),
        "n_invalid",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_repeats"),
        "last_row_at",
    )


def stream_load_monitor(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Watch raw snapshot rows as a stream and keep quality counts per load."""
    use_rocksdb_state(spark)
    return load_monitor(_raw_stream(spark, data_dir), _root(spark, root, "load-monitor"))


def dedupe_rows(rows: DataFrame, root: str) -> DataFrame:
    """Drop exact repeats (all columns equal, NULL equal to NULL) from a row stream.

    The distinct rows are appended to a Parquet file sink, whose commit log
    makes each row appear once across restarts.
    """
    spark = rows.sparkSession
    sink = f"{root}/rows"
    writer = rows.dropDuplicates(list(rows.columns)).writeStream.format("parquet").option("path", sink).outputMode("append")
    run_to_end(writer, f"{root}/_checkpoints/rows")
    return spark.read.schema(rows.schema).parquet(sink)


def stream_dedupe_rows(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Remove exact repeated raw rows from the snapshot stream."""
    use_rocksdb_state(spark)
    return dedupe_rows(_raw_stream(spark, data_dir), _root(spark, root, "dedupe"))


def _feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = read_table(spark, data_dir, "feed_responses").schema
    return stream_table(spark, f"{data_dir.rstrip('/')}/feed_responses.parquet", schema)


def fetch_error_alerts(responses: DataFrame, root: str, window: str = "1 hour") -> DataFrame:
    """Failed responses per shard in tumbling windows of arrival time.

    No watermark: a late response still counts in its own window, so the
    result covers every row whatever the arrival order.  The state is one
    entry per (shard, window) holding a count and the few status codes.
    """
    errors = responses.where(F.col("status") != 200).groupBy("shard_id", F.window("fetched_at", window).alias("w")).agg(
        F.count(F.lit(1)).alias("error_responses"),
        F.collect_set("status").alias("statuses"),
    )
    out = _complete_to_table(errors, f"{root}/alerts", f"{root}/_checkpoints/alerts")
    return out.select(
        "shard_id",
        F.col("w.start").alias("window_start"),
        "error_responses",
        F.array_sort("statuses").cast("array<int>").alias("statuses"),
    )


def stream_fetch_error_alerts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Count failed responses per shard in hourly windows, reading responses as a stream."""
    use_rocksdb_state(spark)
    return fetch_error_alerts(_feed_stream(spark, data_dir), _root(spark, root, "fetch-alerts"))


def _complete_attempts(responses: DataFrame) -> DataFrame:
    """Attempts whose end page is an empty array and all lower pages have arrived."""
    ends = FD.attempt_ends(responses)
    return ends.where(
        (F.col("end_reason") == "empty") & (F.col("kept_pages") == F.col("end_page") - 1)
    ).select(*ATTEMPT_KEYS, "end_page")


def pages_to_records(responses: DataFrame, declared: DataFrame, root: str) -> DataFrame:
    """Emit each complete fetch attempt's typed records exactly once, as pages arrive.

    Every micro-batch (1) lands its responses under a folder named by the
    batch id, (2) re-derives the end page of the attempts it touched from all
    landed pages, (3) keeps attempts that became complete and were not
    emitted by an earlier batch, and (4) writes their records and the emitted
    attempts under the batch's folder.  A replayed batch rewrites the same
    folders with the same rows, so a restart neither loses nor repeats records.
    """
    schema = FD.declared_schema(declared)
    landed, emitted, records = f"{root}/landed", f"{root}/emitted", f"{root}/records"
    page_cols = ["response_id", *PAGE_KEYS, "status", "body", "fetched_at"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.select(*page_cols).write.mode("overwrite").partitionBy("load_id").parquet(f"{landed}/batch_id={batch_id}")
        touched = batch.select(*ATTEMPT_KEYS).distinct()
        loads = [r[0] for r in touched.select("load_id").distinct().collect()]
        if not loads:
            return
        # Only the loads this batch touched are read back (partition pruning).
        all_landed = (
            spark.read.parquet(landed)
            .where((F.col("batch_id") <= batch_id) & F.col("load_id").isin(*loads))
            .select(*page_cols)
        )
        landed_touched = all_landed.join(touched, ATTEMPT_KEYS, "left_semi")
        complete = _complete_attempts(landed_touched)
        if SN.path_exists(spark, emitted):
            before = spark.read.parquet(emitted).where(F.col("batch_id") < batch_id).select(*ATTEMPT_KEYS)
            complete = complete.join(before, ATTEMPT_KEYS, "left_anti")
        # Fix the set of newly complete attempts once: it feeds two writes.
        complete = complete.checkpoint(eager=True)
        kept = FD.kept_pages(landed_touched, complete)
        typed = FD.type_records(FD.explode_records(kept), schema)
        typed.write.mode("overwrite").parquet(f"{records}/batch_id={batch_id}")
        complete.select(*ATTEMPT_KEYS).write.mode("overwrite").parquet(f"{emitted}/batch_id={batch_id}")

    writer = responses.writeStream.foreachBatch(handle)
    run_to_end(writer, f"{root}/_checkpoints/pages")
    spark = responses.sparkSession
    out_schema = FD.type_records(
        spark.createDataFrame([], "shard_id bigint, load_id bigint, attempt int, page int, pos int, record string"), schema
    ).schema
    if not SN.path_exists(spark, records):
        return spark.createDataFrame([], out_schema)
    return spark.read.schema(out_schema).parquet(records).select(*out_schema.fieldNames())


def stream_pages_to_records(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingest responses as they arrive and emit each complete attempt's typed records once."""
    return pages_to_records(_feed_stream(spark, data_dir), declared_fields(spark, data_dir), _root(spark, root, "pages"))


def refresh_on_new_loads(rows: DataFrame, load_rows: Callable[[int], DataFrame], root: str, at=None) -> DataFrame:
    """Rebuild the curated table and the summary whenever a newer load arrives.

    A micro-batch of ``rows`` is only a signal, as it may hold a part of a load's
    files.  Its newest load, if newer than the last one handled, is read whole by
    ``load_rows``, validated and stored as the curated table and then the summary;
    readers take the newest version, and those that this run stored before are
    discarded.  A load failing validation is recorded and leaves both tables as
    they were.  Further files of a handled load, replayed batches and restarts
    with no new load change nothing.  Loads must be published whole.
    """
    silver_t, gold_t, failed_t = f"{root}/silver", f"{root}/gold", f"{root}/failed_loads"
    silver_made, gold_made = [], []

    def last_handled(spark) -> int | None:
        seen = []
        for table in (gold_t, failed_t):
            versions = SN.list_versions(spark, table)
            if versions:
                seen.append(SN.version_meta(spark, table, versions[-1])["extra"]["load_id"])
        return max(seen) if seen else None

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        top = batch.agg(F.max(LOAD)).first()[0]
        last = last_handled(spark)
        if top is None or (last is not None and top <= last):
            return
        try:
            silver = build_silver(load_rows(top), at=at)
        except QualityError as e:
            note = spark.createDataFrame([(top, batch_id, str(e))], "load_id bigint, batch_id bigint, reason string")
            SN.write_version(note, failed_t, skip_empty=False, extra={"load_id": top})
            return
        v = SN.replace_version(silver, silver_t, silver_made, partition_by=LOCATION_COLUMNS, extra={"load_id": top})
        stored = SN.read_version(spark, silver_t, v)
        SN.replace_version(build_gold(stored, at=at), gold_t, gold_made, extra={"load_id": top})

    run_to_end(rows.writeStream.foreachBatch(handle), f"{root}/_checkpoints/refresh")
    spark = rows.sparkSession
    if not SN.list_versions(spark, gold_t):
        empty = spark.createDataFrame([], rows.schema).select(*LOCATION_COLUMNS, "brewery_type")
        return build_gold(empty).limit(0)
    return SN.read_version(spark, gold_t)


def refresh_on_new_snapshot(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Watch stored snapshots as a stream and rebuild the curated table and summary per new load."""
    whole = lambda load_id: rows_of_load(brewery_loads(spark, data_dir), load_id)
    return refresh_on_new_loads(_raw_stream(spark, data_dir), whole, _root(spark, root, "refresh-stream"))


# --- Reference SQL over the stored tables -------------------------------------

STREAM_LOAD_MONITOR_SQL = """
SELECT load_id, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
  count(*) FILTER (WHERE id IS NULL OR length(id) <= 1 OR name IS NULL OR length(name) <= 1) AS n_invalid,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM brewery_loads) d WHERE d.load_id = b.load_id) AS n_repeats,
  max(line_created_at) AS last_row_at
FROM brewery_loads b GROUP BY load_id
"""

STREAM_DEDUPE_ROWS_SQL = "SELECT DISTINCT * FROM brewery_loads"

STREAM_FETCH_ERROR_ALERTS_SQL = """
SELECT shard_id, date_trunc('hour', fetched_at) AS window_start, count(*) AS error_responses,
       list_sort(list_distinct(list(status))) AS statuses
FROM feed_responses WHERE status <> 200 GROUP BY 1, 2
"""
