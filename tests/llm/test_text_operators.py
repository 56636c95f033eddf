"""Operators on texts against brute force over small tables that the tests make up."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from strata.llm.decontaminate import benchmark_overlaps, decontaminate, seed_masks
from strata.llm.line_dedup import LineRuns, drop_shared_lines
from strata.llm.near_dedup import banding, drop_near_duplicates, least_matches, near_duplicates
from strata.llm.sharding import shard_of, shard_records

SCHEMA = "doc_id long, text string, id string, line int"


def words(rnd, n):
    return [rnd.choice("abcdefghij") + str(rnd.randrange(400)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, near copies, shared lines and odd texts."""
    rnd = random.Random(4)
    shared = [" ".join(words(rnd, 6)) for _ in range(4)]
    out = []
    for _ in range(60):
        lines = [" ".join(words(rnd, rnd.randrange(4, 40))) for _ in range(rnd.randrange(1, 5))]
        if rnd.random() < 0.4:
            lines.insert(rnd.randrange(len(lines) + 1), "\t" + rnd.choice(shared).upper() + "  ")
        out.append("\n".join(lines))
    for base in out[:12]:
        for edits in (0, 1, 2, 8):
            copy = base.split(" ")
            for _ in range(edits):
                copy[rnd.randrange(len(copy))] = "changed"
            out.append(" ".join(copy))
    return out + [None, "", " \n\t", "one", "One", "É b", "é b", " ".join(words(rnd, 30_000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Further columns bear names that the operators use inside.
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def line_key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))


def test_shared_lines_stay_in_the_largest_id_alone(docs, texts):
    holders = defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            if len(line_key(line)) >= 20:
                holders[line_key(line)].add(i)
    gone = {k: max(ids) for k, ids in holders.items() if len(ids) >= 3}
    got = {r.doc_id: r for r in drop_shared_lines(docs, counts=True).collect()}
    dropped = 0
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [x for x in lines if gone.get(line_key(x), i) == i]
        dropped += len(lines) - len(kept)
        assert (got[i].text or "") == "\n".join(kept)
        assert (got[i].n_lines, got[i].n_dropped, got[i].id, got[i].line) == (len(lines), len(lines) - len(kept), "x", 1)
    assert dropped > 20 and len(got) == len(texts) and got[texts.index(None)].text is None


def test_line_runs_keep_totals_over_many_batches(spark):
    runs = LineRuns(min_docs=3)
    for batch in ([(1, 2, 90), (2, 3, 95)], [(1, 1, 80), (2, 5, 70)], [(3, 1, 60)], [(1, 1, 10)], [(3, 2, 9)]):
        runs.add(spark.createDataFrame(batch, "line long, n_docs long, keeper long"))
    got = {r.line: (r.n_docs >= 3, r.keeper) for r in runs.merged().collect()}
    assert got == {1: (True, 90), 2: (True, 95), 3: (True, 60)}
    assert sum(map(len, runs.levels)) <= len(runs.levels)


def shingles(text, k):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + k]) for i in range(len(w) - k + 1)} or ({tuple(w)} if w else set())


@pytest.mark.parametrize(("k", "percent"), [(3, 85), (5, 80)])
def test_near_duplicate_groups_match_all_pairs(docs, texts, k, percent):
    sets = [shingles(t, k) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, k, percent).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    assert sum(g != i for i, g in enumerate(group)) > 15


def test_dropping_near_duplicates_keeps_one_row_a_group_and_all_columns(docs):
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    groups = near_duplicates(docs).collect()
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in groups}


def test_bands_and_pruning_keep_the_miss_probability():
    for similarity in (0.8, 0.85, 0.95):
        bands, rows = banding(similarity, 1e-5)
        assert (1 - similarity**rows) ** bands <= 1e-5 and bands * rows <= 128
        assert 0 < least_matches(16, similarity, 1e-5) < 16 * similarity


def test_benchmark_passages_are_found_with_replaced_words(spark):
    rnd = random.Random(8)
    items = [words(rnd, n) for n in (14, 30, 60, 3)]
    clean = [words(rnd, 200) for _ in range(20)]
    leaks = []
    for item in items[:3]:
        for replaced in (0, 1, 3):
            copy = list(item)
            for i in range(replaced):
                copy[4 + i * len(copy) // 4] = "replaced"
            leaks.append(words(rnd, 40) + copy + words(rnd, 10))
    leaks.append(items[2][25:] + words(rnd, 10))  # begins inside an item
    rows = [(i, " ".join(w), "x", 1) for i, w in enumerate(clean + leaks)]
    rows += [(900, None, "x", 1), (901, "", "x", 1), (902, " ".join(items[3]), "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    benchmark = spark.createDataFrame(
        [(i, "; ".join(w).title()) for i, w in enumerate(items)] + [(7, None), (8, "")], "item_id long, text string"
    )
    want = {(len(clean) + i, min(i // 3, 2)) for i in range(len(leaks))}
    for slice_words in (1_000_000, 40):
        found = benchmark_overlaps(docs, benchmark, slice_words=slice_words).collect()
        assert {(r.doc_id, r.item_id) for r in found} == want
    assert {(r.doc_word, r.equal_words) for r in found if r.doc_id == len(clean)} == {(40, 13)}
    kept = decontaminate(docs, benchmark)
    assert {r.doc_id for r in kept.collect()} == {*range(len(clean)), 900, 901, 902} and kept.columns == docs.columns


@pytest.mark.parametrize("length, replaced", [(13, 3), (8, 3), (10, 3), (13, 0), (13, 6), (20, 5)])
def test_a_mask_fits_between_replaced_words_wherever_they_are(length, replaced):
    masks = seed_masks(length, replaced)
    for gone in combinations(range(length), replaced):
        assert any({at + i for i in mask}.isdisjoint(gone) for mask in masks for at in range(length - mask[-1]))


def test_every_way_to_replace_words_of_a_passage_is_found(spark):
    rnd = random.Random(3)
    long, short = words(rnd, 13), words(rnd, 8)
    texts = [
        (n, " ".join(words(rnd, 9) + ["replaced" if i in gone else w for i, w in enumerate(item)] + end))
        for n, item in enumerate((long, short)) for gone in combinations(range(len(item)), 3) for end in ([], words(rnd, 9))
    ]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, " ".join(long)), (1, " ".join(short))], "item_id long, text string")
    found = benchmark_overlaps(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.doc_word) for r in found) == [(i, n, 9) for i, (n, _) in enumerate(texts)]


def test_rows_with_null_or_repeated_ids_leak_each_by_itself(spark):
    rnd = random.Random(6)
    item = " ".join(words(rnd, 20))
    rows = [(None, item), (None, "clean"), (1, item), (1, "clean too"), (1, None), (2, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = decontaminate(docs, spark.createDataFrame([(0, item)], "item_id long, text string"))
    assert {tuple(r) for r in kept.collect()} == {(None, "clean"), (1, "clean too"), (1, None)}


def test_shards_follow_weights_and_a_new_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(20_000).select(F.col("id").alias("key"), F.lit("a").alias("bucket"), F.lit(5).alias("slot"))
    rows = keys.unionAll(keys.limit(50)).unionAll(spark.sql("select null, 'a', 5 from range(40)"))
    got = shard_records(rows, "key", [1.0, 1.0, 2.0], bucket_rows=500)
    shards = defaultdict(list)
    for r in got.collect():
        shards[r.shard].append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert sum(map(len, shards.values())) == 20_090 and abs(len(shards[2]) - 10_000) < 400
    moved = keys.select(shard_of(F.col("key"), [1.0] * 4).alias("a"), shard_of(F.col("key"), [1.0] * 5).alias("b")).where("a <> b")
    assert {r.b for r in moved.distinct().collect()} == {4} and abs(moved.count() - 4000) < 300


def test_empty_tables_give_empty_results(docs, spark):
    none = docs.where("false")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (
        drop_shared_lines(none), near_duplicates(none), drop_near_duplicates(none), benchmark_overlaps(docs, benchmark),
        benchmark_overlaps(none, docs.withColumnRenamed("doc_id", "item_id")), shard_records(none, "doc_id", [1.0, 1.0]),
    ):
        assert result.count() == 0
