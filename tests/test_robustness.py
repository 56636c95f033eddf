"""Malformed pages, loads without ids, repeated runs and page limits, on made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.operators import history as H
from strata.operators.estimates import approx_distinct_by
from strata.schema import LOAD, SOURCE_COLUMNS
from strata.sources import snapshots as SN
from strata.sources.web import fetch_pages


def pages(spark, *bodies):
    rows = [(1, 11, 1, i, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "shard_id long, load_id long, attempt int, page int, body string")


def test_a_load_without_ids_still_ends_and_begins_a_pair(spark):
    rows = [("a", 1), (None, 2), ("a", 3)]
    df = spark.createDataFrame(rows, f"id string, {LOAD} long")
    df = df.select("id", *[F.lit(None).cast("string").alias(c) for c in SOURCE_COLUMNS if c != "id"], LOAD)
    got = H.load_change_summary(df.where("id is not null"), [1, 2, 3]).orderBy("from_load").collect()
    assert [(r.from_load, r.to_load, r.inserted, r.deleted) for r in got] == [(1, 2, 0, 1), (2, 3, 1, 0)]


def test_versions_may_arrive_out_of_order_but_never_twice(spark, scratch):
    for v in (5, 3):
        assert SN.write_version(spark.range(v), f"{scratch}/t", version=v) == v
    assert SN.read_version(spark, f"{scratch}/t").count() == 5
    with pytest.raises(SN.SnapshotError):
        SN.write_version(spark.range(1), f"{scratch}/t", version=3)


def test_many_hot_partition_values_are_all_split(spark):
    df = spark.range(40_000).select("id", (F.col("id") % 40).alias("place"))
    tasks = SN.spread_by_partition(df, ["place"], rows_per_file=100).groupBy("place", F.spark_partition_id().alias("p")).count()
    assert tasks.groupBy("place").agg(F.count("*").alias("n")).where("n < 5").count() == 0


def test_a_few_large_partition_values_never_share_one_task(spark):
    df = spark.range(19_000).select("id", (F.col("id") % 10).alias("place"))
    spread = SN.spread_by_partition(df, ["place"], rows_per_file=2000)
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 19_000 and max(sizes) <= 3000


def test_rows_of_known_number_are_not_counted_before_a_partitioned_write(spark):
    df = spark.range(10).select("id", (F.col("id") % 3).alias("place"))
    spread = SN.spread_by_partition(df, ["place"], rows_per_file=100, n_rows=6400)
    assert ", 64)" in spread._jdf.queryExecution().executedPlan().toString() and spread.count() == 10


def test_page_limit_allows_a_source_that_ends_within_it(spark):
    def fetch(source, page, per_page):
        return 200, "[]" if page >= 20 else '[{"id": "x"}]'

    assert fetch_pages(spark, fetch, sources=[1, 2], max_pages=30).count() == 40
    assert fetch_pages(spark, fetch, sources=[1]).count() == 20
    with pytest.raises(RuntimeError, match="did not end within 19 pages"):
        fetch_pages(spark, fetch, max_pages=19)


def test_small_groups_are_counted_exactly(spark):
    df = spark.range(6000).select(F.when(F.col("id") < 5000, 1).otherwise(2).alias("k"), (F.col("id") % 4500).alias("v"))
    assert {r.k: (r.n_rows, r.est_vs) for r in approx_distinct_by(df, "k", "v").collect()} == {1: (5000, 4500.0), 2: (1000, 1000.0)}
