"""Versioned tables: round trips, empty versions, failed writes and restores."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.sources import snapshots as SN


def test_partition_values_read_back_unchanged(spark, scratch):
    values = ["a/b", "a=b", "O'k", "śląsk", "Ab", "ab", "007", " "]
    df = spark.createDataFrame([(v, i, float(i)) for i, v in enumerate(values)], "city string, n int, x double")
    v = SN.write_version(df, f"{scratch}/t", partition_by=["city"])
    back = SN.read_version(spark, f"{scratch}/t", v)
    assert back.columns == ["city", "n", "x"]
    assert dict(back.select("city", "n").collect()) == {v: i for i, v in enumerate(values)}
    only = spark.createDataFrame([("007", 1)], "code string, n int")
    v2 = SN.write_version(only, f"{scratch}/u", partition_by=["code"])
    assert SN.read_version(spark, f"{scratch}/u", v2).first()["code"] == "007"


def test_empty_version_keeps_schema_and_empty_batch_stores_nothing(spark, scratch):
    empty = spark.createDataFrame([], "country string, n bigint")
    assert SN.write_version(empty, f"{scratch}/e") is None
    assert SN.list_versions(spark, f"{scratch}/e") == []
    v = SN.write_version(empty, f"{scratch}/e", partition_by=["country"], skip_empty=False)
    back = SN.read_version(spark, f"{scratch}/e", v)
    assert back.columns == ["country", "n"] and back.count() == 0


def test_failed_write_leaves_previous_version(spark, scratch):
    ok = spark.range(5).withColumn("v", F.col("id") * 2)
    v1 = SN.write_version(ok, f"{scratch}/f")
    boom = spark.range(5).withColumn("v", F.when(F.col("id") == 3, F.raise_error(F.lit("task failure"))).otherwise(F.col("id")))
    with pytest.raises(Exception):
        SN.write_version(boom, f"{scratch}/f")
    assert SN.list_versions(spark, f"{scratch}/f") == [v1]
    assert sorted(r["v"] for r in SN.read_version(spark, f"{scratch}/f").collect()) == [0, 2, 4, 6, 8]


def test_missing_table_or_version_is_an_error(spark, scratch):
    with pytest.raises(SN.SnapshotError):
        SN.read_version(spark, f"{scratch}/none")
    SN.write_version(spark.range(1), f"{scratch}/g")
    with pytest.raises(SN.SnapshotError):
        SN.read_version(spark, f"{scratch}/g", 7)


def test_versions_are_kept_and_restore_adds_one(spark, scratch):
    t = f"{scratch}/h"
    SN.write_version(spark.createDataFrame([(1,)], "x int"), t)
    SN.write_version(spark.createDataFrame([(2,), (3,)], "x int"), t)
    v = SN.restore(spark, t, 1)
    assert v == 3
    assert [r.x for r in SN.read_version(spark, t).collect()] == [1]
    assert sorted(r.x for r in SN.read_version(spark, t, 2).collect()) == [2, 3]
    whole = SN.read_all(spark, t)
    assert sorted((r.x, r.version) for r in whole.collect()) == [(1, 1), (1, 3), (2, 2), (3, 2)]
    assert whole.where("version = 2").count() == 2


def test_num_files_is_settable(spark, scratch):
    SN.write_version(spark.range(100).repartition(7), f"{scratch}/n", num_files=1)
    files = [f for f in spark.read.parquet(f"{scratch}/n/version=1").inputFiles()]
    assert len(files) == 1


def test_schema_merge_on_write(spark, scratch):
    t = f"{scratch}/m"
    SN.write_version(spark.createDataFrame([(1, "a")], "n int, s string"), t)
    v = SN.write_version(spark.createDataFrame([("b", 2.5)], "s string, extra double"), t, merge_schema=True)
    back = SN.read_version(spark, t, v)
    assert back.columns == ["n", "s", "extra"]
    assert tuple(back.first()) == (None, "b", 2.5)
    with pytest.raises(SN.SnapshotError, match="change type"):
        SN.write_version(spark.createDataFrame([("x",)], "n string"), t, merge_schema=True)
    assert SN.list_versions(spark, t) == [1, 2]
