"""Guarded ingest, repair of broken keys and upkeep by place, over small tables that the tests make up."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

from strata.plans.guard import ingest_whole_loads
from strata.plans.repair import store_repaired
from strata.schema import LOAD, RAW_SCHEMA, SOURCE_COLUMNS
from strata.sources import snapshots as SN
from strata.sources.tables import declared_fields
from strata.streaming import places
from strata.streaming.places import curated_places, refresh_places_on_new_loads
from tests.conftest import data

AT = datetime(2024, 1, 1)


def loads(spark, rows):
    """Rows of (load, id, name, city) with all else equal."""
    full = [{"load_id": a, "id": i, "name": n, "city": c, "country": "X", "latitude": 1.5, "line_created_at": AT} for a, i, n, c in rows]
    return spark.createDataFrame([tuple(r.get(f) for f in RAW_SCHEMA.fieldNames()) for r in full], RAW_SCHEMA)


def test_keys_come_from_the_closest_load_that_agrees(spark, scratch):
    raw = loads(spark, [
        (1, "a1", "Ale", "P"), (2, None, "Ale", "P"), (3, "a3", "Ale", "P"),  # equally close: the earlier load
        (5, "", "Ale", "P"), (5, "", "Ale", "P"),  # repeated, closest to load 3
        (1, "b1", "Bock", "P"), (1, "b2", "Bock", "P"), (2, "x", "Bock", "P"), (4, "b1", "Bock", "P"),  # its donors disagree
        (2, "c1", "N", "P"), (2, "c1", "Cider", "P"), (9, "c1", "Cyder", "Q"),  # own load gives nothing
        (3, "d", None, "P"), (3, "e1", None, "P"), (3, None, "Other", "P"),  # nobody to ask
    ])
    got = sorted(map(repr, (tuple(r) for r in store_repaired(raw, scratch).select(LOAD, "id", "name", "repaired_id", "repaired_name", "source_load").collect())))
    assert got == sorted(map(repr, [
        (2, None, "Ale", "a1", "Ale", 1), (5, "", "Ale", "a3", "Ale", 3), (5, "", "Ale", "a3", "Ale", 3),
        (2, "x", "Bock", None, "Bock", None), (2, "c1", "N", "c1", "Cyder", 9),
        (3, "d", None, None, None, None), (3, "e1", None, "e1", None, None), (3, None, "Other", None, "Other", None),
    ]))
    curated, rest = SN.read_version(spark, f"{scratch}/curated"), SN.read_version(spark, f"{scratch}/quarantine")
    assert (curated.count(), rest.count()) == (raw.count() - 4, 4)
    assert curated.where("load_id = 5 and id = 'a3' and state = 'unknown'").count() == 2
    assert {tuple(r.reasons) for r in rest.where("id = 'd'").collect()} == {("id_too_short", "name_missing")}


def page(number, ids, attempt=1, shard=1, load=2, status=200, second=0):
    body = ids if isinstance(ids, str) else json.dumps([{"id": i, "name": "Brewery"} for i in ids])
    return [shard, load, attempt, number, 100, status, AT.replace(second=second), body]


def test_only_whole_fetches_are_stored(spark, scratch):
    ids = [f"id{i}" for i in range(20)]
    pages = [
        # Load 2: an error, then an early end that loses half of the ids, then everything.
        page(1, ids[:10]), page(2, "", status=500),
        page(1, ids[:10], 2), page(2, [], 2), page(3, ids[10:], 2),
        page(1, ids[:10], 3), page(2, ids[10:], 3), page(3, " [ ] ", 3),
        # Load 3: whole in two shards, one of which is then fetched again with a gap; the first copy of a page counts.
        page(1, ids[:10], load=3, second=5), page(1, ids[:11], load=3, second=4), page(2, [], load=3),
        page(1, ids[11:19], load=3, shard=2), page(2, [], load=3, shard=2),
        page(1, ids[11:], 2, 2, 3), page(3, [], 2, 2, 3),
        # Load 4 never is: one page is no JSON array, then there is no record at all.
        page(1, ids, load=4), page(2, '{"id": 1}', load=4), page(3, [], load=4), page(1, [], 2, load=4),
    ]
    responses = spark.createDataFrame(
        [(i, *p) for i, p in enumerate(pages)],
        "response_id long, shard_id long, load_id long, attempt int, page int, per_page int, status int, fetched_at timestamp, body string",
    )
    raw = loads(spark, [(1, i, "Brewery", "P") for i in [*ids, ids[0], None]])
    declared = declared_fields(spark, data("sf0.001"))
    for _ in range(2):
        judged = ingest_whole_loads(responses, raw, declared, f"{scratch}/bronze")
        assert sorted(tuple(r) for r in judged.collect()) == [
            (2, 1, 10, 1, 1, 10, 0.5, False), (2, 2, 10, 0, 1, 10, 0.5, False), (2, 3, 20, 0, 1, 0, 0.0, True),
            (3, 1, 19, 0, 1, 1, 0.05, True), (3, 2, 20, 1, 1, 0, 0.0, False),
            (4, 1, 20, 1, 1, 0, 0.0, False), (4, 2, 0, 0, 1, 20, 1.0, False),
        ]
        assert SN.list_versions(spark, f"{scratch}/bronze", LOAD) == [2, 3]
    assert [SN.read_version(spark, f"{scratch}/bronze", v, LOAD).count() for v in (2, 3)] == [20, 19]
    first = ingest_whole_loads(responses, raw.limit(0), declared, f"{scratch}/first").where("load_id = 2 and attempt = 2").collect()
    assert [tuple(r)[4:] for r in first] == [(None, None, None, True)]


def test_only_changed_places_are_written_and_every_load_can_be_read(spark, scratch):
    by_load = {
        1: [("a1", "Ale", "P"), ("a1", "Ale", "P"), ("b1", "Bock", "Q"), ("c1", "Cider", None), ("d1", "Dark", "007")],
        2: [("a1", "Ale", "P"), ("b1", "Bock", "Q"), ("c1", "Cider", ""), ("d1", "Dark", "007")],  # a repeat less in P
        3: [("a1", "Ale", "R"), ("x", "Broken", "Q")],
        4: [("b1", "Bock", "Q"), ("a1", "Ale", "P"), ("e1", "Export", "007")],
        5: [("a1", "Ale", "P"), ("b1", "Bock", "Q"), ("e1", "Export", "007")],  # the same rows again
    }
    want = {
        (1, "P", "added", 2), (1, "Q", "added", 1), (1, "unknown", "added", 1), (1, "007", "added", 1),
        (2, "P", "rewritten", 1), (4, "unknown", "removed", 0), (4, "007", "rewritten", 1),
    }
    table, out = f"{scratch}/loads", f"{scratch}/out"
    read = lambda: spark.read.schema(RAW_SCHEMA).parquet(table)
    for arrived in ((1,), (2, 3, 4), (), (5,)):
        for load in arrived:
            rows = loads(spark, [(load, *r) for r in by_load[load]])
            rows.repartition(3).write.mode("append").parquet(table)
        # One file a batch: no batch holds a whole load.
        stream = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", 1).parquet(table)
        changes = refresh_places_on_new_loads(stream, read, out)
    assert {(r.load_id, r.city, r.change, r.n_rows) for r in changes.collect()} == want and changes.count() == len(want)
    for load in (1, 2, 4, 5):
        held = curated_places(spark, out, load)
        assert held.columns == SOURCE_COLUMNS
        assert sorted((r.id, r.name, r.city) for r in held.collect()) == sorted((i, n, c or "unknown") for i, n, c in by_load[load])
    assert SN.read_all(spark, f"{out}/skipped", LOAD).collect()[0].asDict() == {"invalid_rows": 1, "load_id": 3}
    stored = SN.read_all(spark, f"{out}/rows", LOAD).groupBy(LOAD).agg(F.count("*").alias("n")).collect()
    assert {r[0]: r[1] for r in stored} == {1: 5, 2: 1, 4: 1}


def test_loads_that_arrive_together_are_compared_in_one_pass(spark, scratch, monkeypatch):
    """Only changed places are read again, for their rows to be written; they are not counted first."""
    table, out, passes, written = f"{scratch}/loads", f"{scratch}/out", [], []
    rows = [(n, i, name, city) for n in (1, 2, 4) for i, name, city in (("a1", "Ale", "P"), ("a1", "Ale", "P"), ("b1", "Bock", None))]
    rows += [(3, None, "Ale", "P"), (3, "b1", "Bock", None), (5, "b1", "Bock", ""), (5, "c1", "Cider", "Q")]
    loads(spark, rows).repartition(2).write.parquet(table)
    prints, write = places.place_prints, SN.write_version
    monkeypatch.setattr(places, "place_prints", lambda *a: passes.append(a) or prints(*a))
    monkeypatch.setattr(SN, "write_version", lambda df, to, *a, **b: written.append((to, a[0], b.get("n_rows"))) or write(df, to, *a, **b))
    stream = spark.readStream.schema(RAW_SCHEMA).parquet(table)
    changes = refresh_places_on_new_loads(stream, lambda: spark.read.schema(RAW_SCHEMA).parquet(table), out)
    assert len(passes) == 1
    assert [x[1:] for x in written if x[0] == f"{out}/rows"] == [(1, 3), (5, 1)]
    assert {(r.load_id, r.city, r.change, r.n_rows) for r in changes.collect()} == {
        (1, "P", "added", 2), (1, "unknown", "added", 1), (5, "P", "removed", 0), (5, "Q", "added", 1),
    }
    assert SN.list_versions(spark, f"{out}/skipped", LOAD) == [3]
    assert sorted(r.id for r in curated_places(spark, out, 4).collect()) == ["a1", "a1", "b1"]
