"""Replayed loads, stored versions, and changes over a range of loads, on made-up and stored rows."""

from __future__ import annotations

import glob
import itertools
import os

import pytest
from pyspark.sql import functions as F

from strata.operators import history as H
from strata.plans.changes import reduced_loads
from strata.schema import LOAD, RAW_SCHEMA, SOURCE_COLUMNS
from strata.sources import snapshots as SN
from tests.conftest import data
from tests.test_enrich import raw

PAGE = "response_id long, shard_id long, load_id long, attempt int, page int, per_page int, status int, fetched_at timestamp, body string"
DECLARED = "field_name string, data_type string, ordinal int, required boolean"


def pages(spark, *loads):
    rows, number = [], itertools.count()
    for load, *bodies in loads:
        for page, body in enumerate(bodies, 1):
            rows.append((next(number), 1, load, 1, page, 50, 429 if body == "busy" else 200, None, body))
    return spark.createDataFrame(rows, PAGE)


def declared(spark):
    kind = lambda c: "double" if c in ("longitude", "latitude") else "string"
    return spark.createDataFrame([(c, kind(c), i, False) for i, c in enumerate(SOURCE_COLUMNS, 1)], DECLARED)


def test_a_failed_replacement_keeps_the_old_version(spark, scratch):
    made = []
    SN.replace_version(spark.range(3), f"{scratch}/t", made)
    with pytest.raises(Exception):
        SN.replace_version(spark.range(3).select(F.raise_error(F.lit("made to fail")).alias("id")), f"{scratch}/t", made)
    assert made == SN.list_versions(spark, f"{scratch}/t") == [1] and SN.read_version(spark, f"{scratch}/t").count() == 3


def test_version_sizes_match_the_folders(spark, scratch):
    rows = raw(spark, *[dict(load_id=n % 3, id=f"i{n}", name="N", city=str(n % 4)) for n in range(30)])
    plain, placed = f"{scratch}/plain", f"{scratch}/placed"
    SN.write_version(rows.where("load_id = 0").drop(LOAD), plain, 4, LOAD, num_files=3)
    SN.write_version(rows.limit(0).drop(LOAD), plain, 9, LOAD, skip_empty=False)
    SN.write_version(rows.drop(LOAD), placed, 7, LOAD, partition_by=["city"])
    rows.write.parquet(f"{plain}/_staging-left/x")
    for table, want in ((plain, {4: 10, 9: 0}), (placed, {7: 30})):
        got = {r[LOAD]: (r.n_rows, r.n_files, r.n_bytes) for r in SN.version_sizes(spark, table, LOAD).collect()}
        files = {v: glob.glob(f"{table.removeprefix('file:')}/{LOAD}={v}/**/*.parquet", recursive=True) for v in want}
        assert got == {v: (n, len(files[v]), sum(map(os.path.getsize, files[v]))) for v, n in want.items()} and all(files.values())


def test_changes_over_every_range_lead_from_one_load_to_the_other(spark):
    reduced = reduced_loads(spark, data("sf0.001")).where(F.col(LOAD).isin(1, 2, 6, 7)).checkpoint()
    rows = {i: reduced.where(F.col(LOAD) == i).select(*SOURCE_COLUMNS) for i in (1, 2, 6, 7)}
    for a, b in itertools.combinations(rows, 2):
        changes = H.net_changes(reduced, a, b)
        assert H.only_in_one(H.apply_changes(rows[a], changes), rows[b]).isEmpty()


def test_ids_that_end_as_they_began_have_no_net_change(spark):
    rows = raw(
        spark, dict(load_id=1, id="a", name="A"), dict(load_id=3, id="a", name="B"), dict(load_id=4, id="a", name="A"),
        dict(load_id=3, id="guest", name="G"), dict(load_id=1, id="b"), dict(load_id=3, id="b", name="B"), dict(load_id=4, id="b", name="C"),
        dict(load_id=1, id="old", name="O"), dict(load_id=4, id="new", name="N"),
    )
    got = H.net_changes(rows, 1, 4).select("id", "name", "change_type", "n_changes", "last_changed_load").collect()
    assert sorted(map(tuple, got)) == [("b", "C", "update", 2, 4), ("new", "N", "insert", 1, 4), ("old", "O", "delete", 1, 3)]
