"""Change feeds, per-id reduction, history runs and keyed merges.

The loads built here are made up for the test.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.operators import history as H
from strata.schema import LOAD, RAW_SCHEMA, SOURCE_COLUMNS
from tests.conftest import data


def loads(spark, rows):
    """rows: (load_id, id, name, updated_minute) tuples; other columns NULL."""
    full = []
    for load, i, name, minute in rows:
        r = {f.name: None for f in RAW_SCHEMA.fields}
        r.update(id=i, name=name, load_id=load)
        full.append(tuple(r[f.name] for f in RAW_SCHEMA.fields))
    df = spark.createDataFrame(full, RAW_SCHEMA)
    minutes = {(load, i, name): m for load, i, name, m in rows}
    stamp = F.expr("timestamp'2026-03-01 00:00:00'")
    mapping = F.create_map(*[x for (load, i, name), m in minutes.items() for x in (F.lit(f"{load}|{i}|{name}"), F.lit(m))])
    key = F.concat_ws("|", F.col(LOAD).cast("string"), "id", "name")
    return df.withColumn("line_updated_at", stamp + F.make_dt_interval(mins=mapping[key]))


def test_same_records_twice_give_full_reload_unkeyed_and_nothing_keyed(spark):
    rows = [(1, f"id{i}", f"n{i}", 0) for i in range(5)] + [(2, f"id{i}", f"n{i}", 0) for i in range(5)]
    df = loads(spark, rows)
    unkeyed = H.change_feed_unkeyed(df, 1, 2)
    assert sorted(r[0] for r in unkeyed.groupBy("change_type").count().select("count").collect()) == [5, 5]
    assert H.change_feed_keyed(H.one_row_per_key(df)).count() == 0


def test_keyed_feed_kinds(spark):
    rows = [(1, "a", "A", 0), (1, "b", "B", 0), (2, "b", "B2", 0), (2, "c", "C", 0), (3, "a", "A", 0)]
    feed = H.change_feed_keyed(H.one_row_per_key(loads(spark, rows)))
    got = sorted((r.to_load, r.id, r.change_type, r.name) for r in feed.collect())
    assert got == [
        (2, "a", "delete", "A"), (2, "b", "update_postimage", "B2"), (2, "b", "update_preimage", "B"),
        (2, "c", "insert", "C"), (3, "a", "insert", "A"), (3, "b", "delete", "B2"), (3, "c", "delete", "C"),
    ]


def test_reduction_is_independent_of_partitioning(spark):
    rows = [(1, "a", "zz", 5), (1, "a", "bb", 5), (1, "a", "aa", 1), (1, "b", None, 2), (1, "b", "x", 2)]
    df = loads(spark, rows)
    answers = set()
    for n in (1, 3, 7):
        red = H.one_row_per_key(df.repartition(n, "name"))
        answers.add(tuple(sorted((r.id, r.name) for r in red.collect())))
    assert answers == {(("a", "bb"), ("b", "x"))}


def test_history_runs_restart_after_a_gap_and_a_change(spark):
    rows = [(1, "a", "A", 0), (2, "a", "A", 0), (3, "a", "A2", 0), (5, "a", "A2", 0), (4, "z", "Z", 0)]
    runs = H.history_runs(H.one_row_per_key(loads(spark, rows)))
    got = sorted((r.id, r.name, r.valid_from_load, r.valid_to_load, r.is_current) for r in runs.collect())
    assert got == [("a", "A", 1, 2, False), ("a", "A2", 3, 3, False), ("a", "A2", 5, 5, True), ("z", "Z", 4, 4, False)]


def test_change_summary_law(spark):
    df = spark.read.parquet(data("sf0.001") + "/brewery_loads.parquet")
    red = H.one_row_per_key(df)
    summary = {r.to_load: r for r in H.load_change_summary(red).collect()}
    ids = red.groupBy(LOAD).agg(F.count_distinct("id").alias("n")).collect()
    for r in ids:
        if r[LOAD] in summary:
            s = summary[r[LOAD]]
            assert s.inserted + s.updated + s.unchanged == r["n"]


def test_snapshot_plus_change_feed_gives_next_snapshot(spark):
    df = spark.read.parquet(data("sf0.001") + "/brewery_loads.parquet")
    red = H.one_row_per_key(df)
    feed = H.change_feed_keyed(red)
    ids = sorted(r[0] for r in red.select(LOAD).distinct().collect())
    for a, b in zip(ids, ids[1:]):
        before = red.where(F.col(LOAD) == a).select(*SOURCE_COLUMNS)
        step = feed.where(F.col("to_load") == b)
        removed = step.where(F.col("change_type").isin("delete", "update_preimage")).select(*SOURCE_COLUMNS)
        added = step.where(F.col("change_type").isin("insert", "update_postimage")).select(*SOURCE_COLUMNS)
        after = before.exceptAll(removed).unionByName(added)
        want = red.where(F.col(LOAD) == b).select(*SOURCE_COLUMNS)
        assert after.exceptAll(want).count() == 0 and want.exceptAll(after).count() == 0


def test_latest_record_of_every_id(spark):
    rows = [(1, "a", "old", 9), (2, "a", "late", 5), (2, "a", "early", 1), (1, "b", "only", 0), (2, None, "x", 0)]
    got = sorted((r.id, r.name, r.load_id, r.listed) for r in H.latest_per_key(loads(spark, rows)).collect())
    assert got == [("a", "late", 2, True), ("b", "only", 1, False)]


def test_reduction_keeps_extra_columns(spark):
    rows = [(1, "a", "A", 5), (1, "a", "A", 7)]
    red = H.one_row_per_key(loads(spark, rows), keep=("line_updated_at",))
    assert [(r.name, r.line_updated_at.minute) for r in red.collect()] == [("A", 7)]
