"""Estimates within their bounds; geography, components and the classifier against
brute force or held-out accuracy."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from strata.functions.columns import EARTH_RADIUS_KM
from strata.operators.geo import geo_clusters, nearby_pairs
from strata.operators.graph import connected_components
from strata.plans import analytics as A
from strata.schema import LOAD
from tests.conftest import data


def test_distinct_estimates_within_bounds(spark):
    d = data("sf0.01")
    got = {r[LOAD]: r for r in A.approx_distinct_ids_by_load(spark, d).collect()}
    raw = spark.read.parquet(d + "/brewery_loads.parquet")
    exact = {r[LOAD]: (r["n"], r["ids"]) for r in raw.groupBy(LOAD).agg(F.count("*").alias("n"), F.count_distinct("id").alias("ids")).collect()}
    assert set(got) == set(exact)
    for k, (n, ids) in exact.items():
        assert got[k]["n_rows"] == n
        if ids <= 1000:
            assert got[k]["est_ids"] == ids
        assert abs(got[k]["est_ids"] - ids) <= 0.05 * ids


def test_quantiles_are_sizes_within_rank_bound(spark):
    d = data("sf0.01")
    got = {r["country"]: r for r in A.approx_city_size_quantiles(spark, d).collect()}
    raw = spark.read.parquet(d + "/brewery_loads.parquet")
    top = raw.agg(F.max(LOAD)).first()[0]
    rows = raw.where(F.col(LOAD) == top).select(
        *[F.when(F.col(c).isNull() | (F.col(c) == ""), "unknown").otherwise(F.col(c)).alias(c) for c in ("country", "state", "city")]
    ).groupBy("country", "state", "city").count().collect()
    sizes = {}
    for r in rows:
        sizes.setdefault(r["country"], []).append(r["count"])
    for country, s in sizes.items():
        s.sort()
        n = len(s)
        assert got[country]["n_places"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            rank = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            allowed = {s[i - 1] for i in range(max(1, int(rank - tol)), min(n, int(rank + tol)) + 1)}
            assert got[country][col] in allowed


def test_sampled_null_rates_shape(spark):
    out = A.sampled_null_rates(spark, data("sf0.01"), seed=3).collect()
    assert len(out) == 16
    assert len({r["sampled_rows"] for r in out}) == 1
    assert all(0.0 <= r["null_rate"] <= 1.0 for r in out)
    # The id is never NULL in the newest load, the third address line mostly is.
    rates = {r["column"]: r["null_rate"] for r in out}
    assert rates["id"] == 0.0 and rates["address_3"] > 0.5


def _haversine(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


def test_nearby_pairs_match_brute_force(spark):
    rnd = random.Random(5)
    pts = []
    # Made-up clusters, including points across the date line and near a pole.
    for centre in ((45.0, 10.0), (0.0, 179.9995), (0.0, -179.9995), (89.9999, 0.0), (89.9999, 120.0)):
        for _ in range(40):
            pts.append((centre[0] + rnd.uniform(-0.002, 0.002), max(-180.0, min(180.0, centre[1] + rnd.uniform(-0.002, 0.002)))))
    pts += [(95.0, 1.0), (None, 2.0)]
    rows = [(f"id{i:03d}", lat, lon) for i, (lat, lon) in enumerate(pts)]
    df = spark.createDataFrame(rows, "id string, latitude double, longitude double")
    got = {(r.id_a, r.id_b) for r in nearby_pairs(df, 0.2).collect()}
    valid = [(i, lat, lon) for i, lat, lon in rows if lat is not None and -90 <= lat <= 90]
    want = set()
    for x in range(len(valid)):
        for y in range(x + 1, len(valid)):
            a, b = valid[x], valid[y]
            dist = _haversine(a[1:], b[1:])
            if abs(dist - 0.2) < 1e-9:
                continue
            if dist <= 0.2:
                want.add(tuple(sorted((a[0], b[0]))))
    got = {p for p in got if abs(_haversine(*[next(v[1:] for v in valid if v[0] == k) for k in p]) - 0.2) >= 1e-9}
    assert got == want and len(want) > 100


def test_components_match_union_find(spark):
    rnd = random.Random(9)
    # Made-up id-to-contact links.
    edges = [(f"id{rnd.randrange(200):03d}", f"k{rnd.randrange(150)}") for _ in range(260)]
    edges += [(f"id{i:03d}", "shared") for i in range(0, 200, 37)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, k in edges:
        ra, rb = find(i), find("key:" + k)
        if ra != rb:
            parent[ra] = rb
    groups = {}
    for i, _ in edges:
        groups.setdefault(find(i), set()).add(i)
    want = {i: min(g) for g in groups.values() for i in g}
    df = spark.createDataFrame(edges, "id string, key string")
    got = {r.id: r.component for r in connected_components(df).collect()}
    assert got == want


def test_kmeans_assigns_each_point_its_nearest_centre(spark):
    rnd = random.Random(2)
    rows = [(f"id{i}", rnd.uniform(-60, 60), rnd.uniform(-180, 180)) for i in range(300)]
    df = spark.createDataFrame(rows, "id string, latitude double, longitude double")
    out = geo_clusters(df, k=5).collect()
    centres = {r.cluster: (r.centre_latitude, r.centre_longitude) for r in out}
    assert len(out) == 300 and len(centres) == 5
    for r in out:
        best = min(_haversine((r.latitude, r.longitude), c) for c in centres.values())
        assert r.distance_km <= best + 1e-6


def test_classifier_meets_held_out_bar(spark):
    d = data("sf0.01")
    pred = A.brewery_type_classifier(spark, d)
    rows = A.breweries_of_load(spark, d).select("id", "brewery_type")
    codes = [r[0] for r in spark.read.parquet(d + "/brewery_types.parquet").select("type_code").collect()]
    j = pred.join(rows, "id")
    assert j.where(~F.col("predicted_type").isin(*codes)).count() == 0
    train = j.where(~F.col("held_out") & F.col("brewery_type").isin(*codes))
    top = train.groupBy("brewery_type").count().orderBy(F.desc("count"), "brewery_type").first()[0]
    held = j.where("held_out")
    acc = held.agg(F.avg((F.col("predicted_type") == F.col("brewery_type")).cast("double"))).first()[0]
    base = held.agg(F.avg((F.col("brewery_type") == top).cast("double"))).first()[0]
    assert acc >= base - 0.02


def test_long_chain_in_random_order_settles(spark):
    # A made-up chain of 2,000 ids whose order along the chain is random.
    n = 2000
    ids = [f"id{i:04d}" for i in range(n)]
    random.Random(5).shuffle(ids)
    edges = [(i, f"k{k}") for k, i in enumerate(ids)] + [(i, f"k{k}") for k, i in enumerate(ids[1:])]
    got = connected_components(spark.createDataFrame(edges, "id string, key string")).collect()
    assert {r.component for r in got} == {"id0000"} and len(got) == n
