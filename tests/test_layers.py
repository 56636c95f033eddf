"""Validation, location fill, summary and report rules on small hand-built rows.

All breweries, ids and names here are made up for the test.
"""

from __future__ import annotations

import pytest

from strata.functions.columns import fill_locations, invalid_key, website_host
from strata.operators import summary as S
from strata.operators.quality import QualityError, quality_gate, quarantine
from strata.schema import RAW_SCHEMA


def raw_rows(spark, rows):
    """Rows given as dicts of some source columns; the rest are NULL."""
    full = []
    for r in rows:
        full.append(tuple(r.get(f.name) for f in RAW_SCHEMA.fields))
    return spark.createDataFrame(full, RAW_SCHEMA)


def test_key_length_counts_code_points_without_trimming(spark):
    names = [None, "", "x", "ś", "🍺", "ab", "  ", "Ōk"]
    df = raw_rows(spark, [{"id": "id-00", "name": n} for n in names])
    got = [r[0] for r in df.select(invalid_key().alias("bad")).collect()]
    assert got == [True, True, True, True, True, False, False, False]


def test_row_breaking_both_rules_is_one_invalid_row_with_both_reasons(spark):
    df = raw_rows(spark, [{"id": None, "name": "x"}, {"id": "ok-id", "name": "fine"}])
    rows = quarantine(df).collect()
    assert len(rows) == 1
    assert rows[0]["reasons"] == ["id_missing", "name_too_short"]


def test_quality_gate_raises_and_passes(spark):
    good = raw_rows(spark, [{"id": "a1", "name": "  "}, {"id": "a1", "name": "dup id is fine"}])
    assert quality_gate(good).count() == 2
    bad = raw_rows(spark, [{"id": "a1", "name": "ok"}, {"id": "a2", "name": "🍺"}])
    with pytest.raises(QualityError):
        quality_gate(bad)


def test_fill_reads_null_and_empty_as_unknown_only(spark):
    df = raw_rows(spark, [{"id": "i1", "name": "n1", "country": None, "state": "", "city": " "}])
    row = fill_locations(df).first()
    assert (row["country"], row["state"], row["city"]) == ("unknown", "unknown", " ")


def ten_rows(spark):
    spec = [("United States", "Oregon", "Portland", "micro", 3), ("United States", "Maine", "Portland", "micro", 2),
            ("England", "Kent", "Dover", "bar", 2), ("England", "Kent", "Dover", "micro", 1),
            ("England", "Kent", "Dover", "taproom", 1), ("Ireland", None, None, None, 1)]
    rows, n = [], 0
    for country, state, city, kind, k in spec:
        for _ in range(k):
            n += 1
            rows.append({"id": f"id-{n:02d}", "name": f"Brewery {n}", "country": country, "state": state,
                         "city": city, "brewery_type": kind})
    return raw_rows(spark, rows)


def test_top_k_ties_go_to_keys_ascending_nulls_last(spark):
    df = spark.createDataFrame(
        [("b", "s", "c", None, 5), ("b", "s", "c", "micro", 5), ("a", "s", "c", "micro", 5), ("a", "s", "c", "bar", 1)],
        "country string, state string, city string, brewery_type string, brewery_count bigint",
    )
    got = [tuple(r) for r in S.top_k(df, "brewery_count", ["country", "state", "city", "brewery_type"], 3).collect()]
    assert got == [(1, "a", "s", "c", "micro", 5), (2, "b", "s", "c", "micro", 5), (3, "b", "s", "c", None, 5)]


def test_website_host_rule(spark):
    urls = ["https://WWW.Example.com/path", "http://www.www.x.org:8080", "example.net?q=1", "ftp://a.b#frag",
            "HTTPS://Brew.example/"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = [r[0] for r in df.select(website_host("u")).collect()]
    assert got == ["example.com", "www.x.org", "example.net", "a.b", "brew.example"]


def test_layers_balance_for_every_passing_load(spark):
    from strata.plans.audits import layer_reconciliation
    from tests.conftest import data

    rows = layer_reconciliation(spark, data("sf0.01")).collect()
    assert rows and all(r.balanced for r in rows if r.passes)
    assert any(not r.passes for r in rows)
