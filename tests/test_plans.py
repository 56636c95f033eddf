"""Plan shape: scans read only the needed columns, load filters reach the scan,
top-k avoids a full sort, and no Python runs inside the hot plans."""

from __future__ import annotations

from strata.plans import audits, changes, reports
from tests.conftest import data


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_scan_is_pruned_and_filtered(spark):
    p = plan(reports.city_totals(spark, data("sf0.01")))
    read = p.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    assert {c.split(":")[0] for c in read.split(",")} == {"brewery_type", "city", "country", "state", "load_id"}
    assert "PushedFilters: [IsNotNull(load_id), EqualTo(load_id," in p


def test_top_k_is_not_a_full_sort(spark):
    p = plan(reports.top_cities_by_total(spark, data("sf0.01")))
    assert "TakeOrderedAndProject" in p


def test_no_python_in_core_plans(spark):
    for df in (
        reports.gold_report(spark, data("sf0.01")),
        audits.column_stats(spark, data("sf0.01")),
        changes.change_feed_keyed(spark, data("sf0.01")),
    ):
        p = plan(df)
        assert "Python" not in p and "ArrowEval" not in p


def test_change_feed_has_no_self_join(spark):
    """Rows only meet the broadcast list of repeated ids; loads are never joined with each other."""
    joins = [line for line in plan(changes.change_feed_keyed(spark, data("sf0.01"))).splitlines() if "Join" in line]
    assert len(joins) == 2 and all("BroadcastHashJoin" in j and ("LeftAnti" in j or "LeftSemi" in j) for j in joins)


def test_hot_partition_value_is_split_over_tasks(spark, scratch):
    from pyspark.sql import functions as F

    from strata.sources import snapshots as SN

    # One city holds a third of the rows; with a small file size it must be written by several tasks.
    df = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, "Hot").otherwise(F.concat(F.lit("c"), (F.col("id") % 50).cast("string"))).alias("city"),
        F.col("id"),
    )
    spread = SN.spread_by_partition(df, ["city"], rows_per_file=200)
    per_task = spread.where("city = 'Hot'").groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) >= 3
    assert max(r["count"] for r in per_task) <= 500
    assert sum(r["count"] for r in per_task) == 1000
    assert spread.count() == 3000
