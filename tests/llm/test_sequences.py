"""Periodic runs, shared beginnings of conversations and outlying statistics
against brute force over small tables that the tests make up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm.outliers import CUT, LEAST_GROUP, document_rules, judge_statistics, text_counts
from strata.llm.periodic import periodic_runs, run_digest
from strata.llm.prefix_trie import DoubleArray, shared_beginnings

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, runs int, path string"


def words_of(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts, many of them repetitive, and odd ones."""
    rnd = random.Random(5)
    out = [None, "", " \n\t", "one", "a " * 5, "a " * 6, "é b #   c\x1cd", "x y " * 40_000, "line\n\nline\n line\nline"]
    for _ in range(150):
        w = [rnd.choice("abcdefgh" if rnd.random() < 0.5 else "ab") for _ in range(rnd.randrange(80))]
        if rnd.random() < 0.6:
            w += w[-rnd.randrange(1, 12) :] * rnd.randrange(2, 12) + w[: rnd.randrange(4)]
        out.append("".join(x + rnd.choice(" \n") for x in w))
    return out + out[20:25]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Further columns bear names that the operators use inside.
    return spark.createDataFrame([(i, t, None, "s", 1, "p") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(6, 4 * q) and i > start:
                found.setdefault((start, i + q - start), q)
            i += 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_periodic_runs_and_collapsed_texts_match_a_plain_search(docs, texts):
    got = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = words_of(text)
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 2)]
        assert [tuple(r) for r in got[i].runs] == runs
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_run_digest_names_the_most_repetitive_run(docs, texts):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in run_digest(docs).where("doc_id > 8").collect():
        runs = plain_runs(words_of(texts[r.doc_id]))
        best = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2])) if runs else (None,) * 3
        milli = 1000 * best[1] // best[2] if runs else None
        assert tuple(r)[1:6] == (len(runs), *best, milli)
        assert r.runs_sha256 == sha("".join(f"{s},{n},{q}\n" for s, n, q in runs))


def test_double_array_finds_exactly_the_sequences_put_in():
    rnd, trie, nodes = np.random.default_rng(3), DoubleArray(), {0: ()}
    for _ in range(4):
        parents = np.array([n for n in nodes if len(nodes[n]) == max(map(len, nodes.values()))])
        pairs = [(p, s) for p in parents for s in sorted(rnd.choice(300, rnd.integers(1, 6), replace=False))]
        p, s = map(np.array, zip(*pairs))
        trie.add(p, s)
        children = trie.walk(p, s)
        assert len(set(children.tolist()) | set(nodes)) == len(nodes) + len(pairs)
        nodes |= {c: (*nodes[a], b) for c, a, b in zip(children.tolist(), p.tolist(), s.tolist())}
    known = set(nodes.values())
    for node, sequence in nodes.items():
        reached = trie.walk(np.full(300, node), np.arange(300))
        assert [nodes.get(c) for c in reached.tolist() if c >= 0] == [(*sequence, s) for s in range(300) if (*sequence, s) in known]


def plain_trie(conversations):
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, m in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(m) - 1) * len(words_of(node[-1][1] if node else ""))
    for node, m in members.items():
        ends = ",".join(str(c) for c in sorted(m) if conversations[c] == node)
        yield (min(m), len(node), min(members[node[:-1]]) if node else None, len(m), children[node], leaves[node], saved[node],
               hashlib.sha256(ends.encode()).hexdigest())


@pytest.mark.parametrize("shard_turns", [0, 7, 200_000])
def test_shared_beginnings_match_a_plain_trie(spark, shard_turns):
    # Made-up conversations: many share first turns, many are equal, some have no turns.
    rnd = random.Random(2)
    say = lambda: (rnd.choice(["user", "bot"]), rnd.choice(["hi", "hello there", "", "what  is\nthis"]))
    conversations = {c: tuple(say() for _ in range(rnd.choice([0, 1, 2, 3, 5]))) for c in range(150)}
    conversations |= {c: conversations[3] + (("user", "more"),) for c in range(500, 540)}
    conversations |= {7_000_000_000: tuple(("user", f"turn {i}") for i in range(60))}
    rows = [(c, i or None, r or None, t or None, "x", 1) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rows.append((None, 1, "user", "of no conversation", "x", 1))
    rnd.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string, depth int").repartition(4)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = shared_beginnings(turns, ids, shard_turns).collect()
    assert sorted(map(tuple, got)) == sorted(plain_trie(conversations))


def test_text_counts_match_plain_counts(docs, texts):
    got = {r.doc_id: r for r in text_counts(docs).collect()}
    for i, text in enumerate(texts):
        words, lines = words_of(text), [x for x in (text or "").split("\n") if words_of(x)]
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        again = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again), len(lines))
        assert tuple(got[i])[3:] == want


def test_outliers_of_a_group_go_and_others_stay(spark):
    rnd = random.Random(9)
    write = lambda n, word: " ".join(word() for _ in range(n))
    short, long = (lambda: "a" * rnd.randrange(2, 6)+ str(rnd.randrange(99))), (lambda: "b" * rnd.randrange(20, 30) + str(rnd.randrange(99)))
    rows = [(i, write(rnd.randrange(30, 200), short), "x", None) for i in range(LEAST_GROUP)]
    rows += [(1000 + i, write(rnd.randrange(30, 200), long), "y", "b") for i in range(2 * LEAST_GROUP)]
    # Long words are usual in one group alone; a tenth of symbols is not usual anywhere.
    rows += [(2000, write(80, long), "x", None), (2001, write(80, long), "y", "b"), (2002, write(80, short) + " ###$$$" * 9, "x", None)]
    rows += [(3000, write(80, long), "z", "alone"), (3001, None, "x", None), (3002, "too short", "y", "b")]
    rows += [(3003, write(80, long), "z", "alone")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("x", F.lit(1))
    got = judge_statistics(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id for r in got if not r.kept} == {2000, 2002, 3001, 3002}
    assert {r.doc_id for r in got if r.distance is None} == {3000, 3001, 3002, 3003}
    assert all((r.distance > CUT) != r.kept for r in got if r.distance is not None)


def test_empty_tables_give_empty_results(spark, docs):
    none, turns = docs.where("false"), spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    for result in (run_digest(none), judge_statistics(none), shared_beginnings(turns)):
        assert result.count() == 0


def test_stored_documents_keep_what_is_labelled_fit(spark):
    from tests.conftest import data

    kept = document_rules(spark, data("sf0.01")).join(spark.read.parquet(data("sf0.01") + "/labels.parquet"), "doc_id")
    share = {r.fit: r.kept for r in kept.groupBy(((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("fit"), "quality").agg(
        F.avg(F.col("kept").cast("int")).alias("kept")).where("fit or quality = 0").collect()}
    assert share[True] > 0.95 and share[False] < 0.1
