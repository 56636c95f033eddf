"""Streaming jobs equal their batch answers, and reruns with the same progress
folder add nothing."""

from __future__ import annotations

from pyspark.sql import functions as F
from strata.schema import RAW_COLUMNS
from strata.streaming import jobs as J
from tests.conftest import data


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_dedupe_stream_equals_distinct_and_restart_adds_nothing(spark, scratch):
    d = data("odd")
    first = J.stream_dedupe_rows(spark, d, root=scratch)
    want = spark.read.parquet(d + "/brewery_loads.parquet").select(*RAW_COLUMNS).distinct()
    assert first.count() == want.count()
    assert first.exceptAll(want).count() == 0
    again = J.stream_dedupe_rows(spark, d, root=scratch)
    assert again.count() == want.count()


def test_load_monitor_equals_batch_counts(spark, scratch):
    d = data("odd")
    got = {r.load_id: r for r in J.stream_load_monitor(spark, d, root=scratch).collect()}
    raw = spark.read.parquet(d + "/brewery_loads.parquet").select(*RAW_COLUMNS)
    distinct = {r.load_id: r["count"] for r in raw.distinct().groupBy("load_id").count().collect()}
    for r in raw.groupBy("load_id").agg(F.count("*").alias("n"), F.count_distinct("id").alias("ids")).collect():
        g = got[r.load_id]
        assert (g.n_rows, g.n_ids, g.n_repeats) == (r.n, r.ids, r.n - distinct[r.load_id])
    assert _rows(J.stream_load_monitor(spark, d, root=scratch)) == _rows(spark.createDataFrame(list(got.values())))


def test_refresh_stream_builds_newest_summary_and_is_idempotent(spark, scratch):
    d = data("sf0.001")
    gold = J.refresh_on_new_snapshot(spark, d, root=scratch)
    raw = spark.read.parquet(d + "/brewery_loads.parquet")
    top = raw.agg(F.max("load_id")).first()[0]
    assert gold.agg(F.sum("brewery_count")).first()[0] == raw.where(F.col("load_id") == top).count()
    again = J.refresh_on_new_snapshot(spark, d, root=scratch)
    assert _rows(again) == _rows(gold)


def test_a_load_in_many_files_is_handled_once_and_whole(spark, scratch):
    rows = spark.read.parquet(data("sf0.001") + "/brewery_loads.parquet").select(*RAW_COLUMNS).where("load_id in (1, 2, 3)").checkpoint()
    table, handled = f"{scratch}/loads", []

    def whole(load_id):
        handled.append(load_id)
        return spark.read.schema(rows.schema).parquet(table).where(F.col("load_id") == load_id)

    for run, loads in enumerate(((1, 2), (3,), ())):
        for load in loads:
            rows.where(F.col("load_id") == load).repartition(5).write.mode("append").parquet(table)
        # One file a batch: no batch holds a whole load.
        stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(table)
        gold = J.refresh_on_new_loads(stream, whole, f"{scratch}/out")
        newest = rows.where(F.col("load_id") == min(run + 2, 3))
        assert gold.agg(F.sum("brewery_count")).first()[0] == newest.count()
    assert len(handled) == len(set(handled)) and handled[-1] == 3
