"""Matching and completing records, against brute force over rows that the tests make up."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from strata.operators.nearest import nearest_places
from strata.operators.similar import _sought_segments
from strata.plans.enrich import conformed_places, known_values, merged_records, same_brewery_candidates, same_name_pairs
from strata.schema import RAW_SCHEMA
from tests.conftest import data

PLACE = "id string, name string, country string, state string, city string"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(text):
    return " ".join((text or "").lower().replace("\t", " ").replace("\r", " ").replace("\n", " ").split(" ")).strip(" ")


def close_pairs(rows, most):
    """Every pair of a city at most ``most`` edits apart, by comparing all of them."""
    squeeze = lambda t: " ".join(x for x in plain(t).split(" ") if x)
    cities = {}
    for r in rows:
        key = tuple(map(squeeze, (r[2], r[3], r[4])))
        if all(key) and squeeze(r[1]):
            cities.setdefault(key, []).append((r[0], r[1], squeeze(r[1])))
    for members in cities.values():
        members.sort()
        for i, a in enumerate(members):
            for b in members[i + 1 :]:
                if abs(len(a[2]) - len(b[2])) <= most and (n := edits(a[2], b[2])) <= most:
                    yield a[0], b[0], a[1], b[1], n


def test_every_close_pair_of_names_is_found(spark):
    rnd, rows = random.Random(11), []
    for i in range(900):
        name = "".join(rnd.choice("abß é🍺") for _ in range(rnd.randrange(1, 9)))
        if i % 3 == 0:
            name = f"Old {rnd.choice(['Mill', 'Mall', 'Mills', 'mill ', 'Hill'])}\t {rnd.choice(['Brewery', 'Brewry', 'Breweries'])}"
        rows.append((f"id{i}", name, "X", rnd.choice(["S", " s", "T"]), rnd.choice(["C ", "c", "D", "", None])))
    df = spark.createDataFrame(rows, PLACE)
    for most in (0, 1, 2, 3):
        want = sorted(close_pairs(rows, most))
        got = sorted(map(tuple, same_name_pairs(df, most).collect()))
        assert got == want and len(got) > 100


def test_a_name_looks_for_few_segments(spark):
    """Each one is a row that is shuffled: with two edits these are 5, 4 and 3 for names as long, one and two shorter."""
    name = spark.createDataFrame([("abcdefghijklmnopqrst",)], "name string")
    assert [name.select(F.size(_sought_segments(F.col("name"), most))).first()[0] for most in (0, 1, 2, 3)] == [1, 4, 12, 26]


def test_pairs_of_the_stored_load_match_brute_force(spark):
    from strata.plans.analytics import breweries_of_load

    rows = breweries_of_load(spark, data("sf0.01")).select("id", "name", "country", "state", "city").collect()
    got = same_brewery_candidates(spark, data("sf0.01")).collect()
    assert sorted(map(tuple, got)) == sorted(close_pairs(rows, 2))


def km(a, b):
    (la, lo), (lb, lp) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_place_everywhere_on_the_globe(spark):
    rnd = random.Random(5)
    crowd = [(48.1 + rnd.random() / 500, 11.5 + rnd.random() / 500) for _ in range(400)]
    places = crowd + [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(60)]
    places += [(10.0, 179.99), (10.0, -179.98), (90.0, 7.0), (-89.9, 120.0), crowd[0], (0.0, 20.0), (0.0, 22.0)]
    points = [(10.0, 180.0), (10.0, -180.0), (89.9, -100.0), (-90.0, 0.0), crowd[0], (48.1, 11.5), (0.0, 21.0), (0.0, -159.0)]
    points += [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(150)]
    point = "id string, latitude double, longitude double"
    named = [(f"b{i:03}", *p) for i, p in enumerate(places)]
    rnd.shuffle(named)
    got = nearest_places(spark.createDataFrame([(str(i), *p) for i, p in enumerate(points)], point), spark.createDataFrame(named, point))
    got = {int(r.id): r for r in got.collect()}
    assert len(got) == len(points)
    for i, p in enumerate(points):
        distances = {b: km(p, q) for b, *q in named}
        least = min(distances.values())
        want = min(b for b, d in distances.items() if d <= least + 1e-6)
        assert got[i].nearest_id == want and math.isclose(got[i].distance_km, distances[want], abs_tol=1e-6)


def test_without_places_nothing_is_near(spark):
    points = spark.createDataFrame([("a", 1.0, 1.0)], "id string, latitude double, longitude double")
    assert nearest_places(points, points.where(F.lit(False))).count() == 0


def raw(spark, *rows):
    """Made-up raw rows; columns left out are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in RAW_SCHEMA.fields) for r in rows], RAW_SCHEMA)


def test_last_known_values_reach_over_gaps_and_keep_positions_whole(spark):
    rows = raw(
        spark,
        dict(load_id=1, id="a", name="A", phone="1", longitude=1.0, latitude=2.0, street=""),
        dict(load_id=2, id="a", name="A2", longitude=9.0, street=None),
        dict(load_id=5, id="a", latitude=7.0, city="C"),
        dict(load_id=4, id="gone", name="G"), dict(load_id=5, id="new", longitude=3.0),
    )
    got = {r.id: r for r in known_values(rows, 5).collect()}
    assert set(got) == {"a", "new"}
    a = got["a"]
    assert (a.name, a.phone, a.street, a.city, a.longitude, a.latitude) == ("A2", "1", "", "C", 1.0, 2.0)
    assert a.recovered == ["name", "longitude", "phone", "street"]
    assert (got["new"].longitude, got["new"].recovered) == (None, [])


def test_spellings_of_a_place_share_one_row(spark):
    rows = raw(
        spark,
        *[dict(country="X", state="S", city=c, brewery_type=t) for c, t in (("Bree", "micro"), (" bree", "Micro "), ("Bree", None), ("BREE\t", "micro"))],
        dict(country="X", state="", state_province="s", city="bree", brewery_type="micro"), dict(country=None, city=" ", brewery_type=""),
    )
    got = sorted(map(tuple, conformed_places(rows).collect()), key=str)
    assert got == [("X", "S", "Bree", "micro", 4, 4), ("X", "S", "Bree", None, 1, 4), ("unknown", "unknown", "unknown", "", 1, 1)]


def test_merged_records_take_what_the_fullest_one_lacks(spark):
    place = dict(country="X", state="S", city="C")
    rows = raw(
        spark,
        dict(id="a", name="Old Mill", phone="555 123 4567", longitude=1.0, **place),
        dict(id="b", name="Old Mill!", phone="5551234567", website_url="http://mill.example/x", street="", postal_code="7", **place),
        dict(id="c", name="Old Mills", website_url="https://www.mill.example", longitude=3.0, latitude=4.0, **place),
        dict(id="d", name="Old Mill", phone="555 999 0000", latitude=1.0, **place),  # no shared contact
        dict(id="e", name="Another", phone="555 123 4567", **place),  # another name
    )
    got = {r.id: r for r in merged_records(rows).collect()}
    assert {i: r.ids for i, r in got.items()} == {"b": ["a", "b", "c"], "d": ["d"], "e": ["e"]}
    b = got["b"]
    assert (b.name, b.phone, b.street, b.longitude, b.latitude) == ("Old Mill!", "5551234567", "", 3.0, 4.0)
    assert (got["d"].latitude, got["d"].phone) == (None, "555 999 0000")


def test_blank_and_missing_contacts_link_nothing(spark):
    place = dict(name="Old Mill", country="X", state="S", city="C")
    rows = raw(
        spark,
        dict(id="a", phone="555 123", website_url="http://", **place), dict(id="b", phone="555123", website_url="http://", **place),  # too short, no host
        dict(id="c", **place), dict(id="d", phone="", website_url="", **place),
        dict(id="e", phone="5550001111", website_url="mill.example", **place), dict(id="f", phone="555-000-1111", website_url="www.mill.example/", **place),  # both alike
        dict(id="g", phone="5550001111", country="X", state="S", city="C"), dict(id="h", phone="5550001111", name="Old Mill", country="X", state="S"),
    )
    assert sorted(r.ids for r in merged_records(rows).collect()) == [["a"], ["b"], ["c"], ["d"], ["e", "f"], ["g"], ["h"]]
