"""Token operators against whole-text tokenizers; search and classifiers against
brute force and held-out accuracy, over small tables that the tests make up."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import language
from strata.llm.language import codewords, predict_languages
from strata.llm.packing import pack_documents, pack_remainders
from strata.llm.quality import drop_unfit, judge_documents, site_shares
from strata.llm.token_counts import token_count
from strata.llm.token_files import read_token_files, with_checksum, write_token_files
from strata.llm.tokenizing import tokenizer, tokenizer_file
from strata.llm.topk import top_inner_products
from tests.conftest import data

# Made-up texts with odd white space, scripts, marks and a special token.
ODD = [
    None, "", " ", "\n\n", "a  b", "a \n b", " lead", "trail ", "tab\tand nbsp  wide", "it's we'll 's", "\x00nul \x00",
    "x<|endoftext|>y <|endoftext|> z", "İstanbul ΣΑΣ ǅ ﬁne", "été été, É. straße!!", "漢字 かな 한국어", "🍺🍺 a🍺b 12345 3.14",
    "\x1c sep \x85 next", "WORD!!?? &&& *** a.b,c;d", "ŉ ª º ² ½ Ⅷ", "a" * 5000, "word " * 40_000,
    " " * 1_000_000, "a" + "\n" * 1_000_000 + "b", "漢字かな" * 500 + "\n" + "漢字" * 900,
]


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(3)
    pool = ["The", "house,", "über", "año.", "don't", "x1", "\n", "—", "garden"]
    return ODD + [" ".join(rnd.choices(pool, k=rnd.randrange(1, 900))) for _ in range(60)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)


def whole_ids(name, texts):
    coded = tokenizer(tokenizer_file(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [e.ids for e in coded]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_counts_equal_those_of_whole_texts(docs, texts):
    want = [len(x) for x in whole_ids("byte_bpe_50k.json", texts)]
    rows = docs.select("doc_id", token_count(F.col("text"), tokenizer_file("byte_bpe_50k.json")).alias("n")).collect()
    assert {r.doc_id: r.n for r in rows} == dict(enumerate(want))


def test_token_files_round_trip(docs, texts, scratch, spark):
    write_token_files(docs, scratch, tokenizer_file("word_bpe_49k.json"))
    want, start = {}, 0
    for i, ids in enumerate(whole_ids("word_bpe_49k.json", texts)):
        want[i] = (start, len(ids) + 1, crc(ids + [1]))
        start += len(ids) + 1
    got = with_checksum(read_token_files(spark, scratch)).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in got} == want
    one = read_token_files(spark, scratch).where("doc_id = 15").collect()
    assert len(one) == 1 and one[0].start == want[15][0]


def test_packed_pieces_cover_every_text_once(docs, texts):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, tokenizer_file("byte_bpe_50k.json")).collect():
        assert crc(r.ids) == r.ids_crc32 and len(r.ids) == r.length > 0
        pieces[r.doc_id].append((r.start, r.ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, ids in enumerate(whole_ids("byte_bpe_50k.json", texts)):
        parts = sorted(pieces[i], key=lambda p: p[0])
        assert [x for _, part, _ in parts for x in part] == ids + [0] and {n for _, _, n in parts} == {len(ids) + 1}
        assert [s for s, _, _ in parts] == list(np.cumsum([0] + [len(p) for _, p, _ in parts])[:-1])
    for parts in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == list(ends[:-1]) and ends[-1] <= 1024
    total = sum(n for parts in sequences.values() for _, n in parts)
    assert len(sequences) * 1024 < 1.1 * total


def test_short_texts_are_packed_with_little_padding():
    lengths = np.random.default_rng(5).integers(1, 400, 512)
    owner, size, window, windows = pack_remainders(lengths, 1024)
    assert (np.bincount(owner, size) == lengths).all() and np.bincount(window, size).max() <= 1024
    assert windows <= 1.01 * lengths.sum() / 1024 + 1


def test_top_k_equals_brute_force_with_ties_and_repeated_rows(spark):
    rnd = np.random.default_rng(1)
    x = np.floor(rnd.normal(size=(700, 12)) * 6).astype(int)
    x[100:180] = x[100]  # one common vector
    ids = [*range(699), 42]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, x)], "id long, v array<long>")
    got = defaultdict(list)
    found = top_inner_products(df, F.col("id") % 20 == 0, k=7, pivots=9, block_queries=10, block_vectors=150)
    for r in found.orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    for q in range(0, 699, 20):
        ranked = sorted((-int(x[j] @ x[q]), i) for j, i in enumerate(ids) if i != q)[:7]
        assert got[q] == [(i, -s) for s, i in ranked]
    few = top_inner_products(df.where("id < 3"), F.lit(True), k=7, pivots=9)
    assert few.count() == 6 and top_inner_products(df.where("false"), F.lit(True)).count() == 0


def test_languages_are_told_apart_on_held_out_documents(spark):
    docs = spark.read.parquet(data("sf0.01") + "/documents.parquet").withColumn("score", F.lit("mine"))
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "12 !!")], "doc_id long, text string")
    held = F.col("doc_id") % 4 == 2
    rows = docs.where(held).unionByName(odd, allowMissingColumns=True)
    got = predict_languages(rows, docs.where(~held), max_training=400).collect()
    known = [r for r in got if r.doc_id >= 0]
    assert sum(r.lang == r.lang_pred for r in known) > 0.97 * len(known)
    assert {(r.lang_pred, r.score) for r in got if r.doc_id < 0} == {("und", 0.0)}
    assert {r.lang_pred for r in predict_languages(odd, docs.where("false")).collect()} == {"und"}
    assert all(len({tuple(row) for row in codewords(n)}) == n for n in (2, 4, 5, 40))


def test_copies_of_a_text_are_drawn_one_by_one(spark, monkeypatch):
    sizes = []
    fit = language.fit_bits
    monkeypatch.setattr(language, "fit_bits", lambda profiles, targets: sizes.append(len(profiles)) or fit(profiles, targets))
    text = F.when(F.col("id") % 2 == 0, "the same words").otherwise("les mêmes mots")
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), text.alias("text"), (F.col("id") % 2).cast("string").alias("lang"))
    assert predict_languages(docs, docs, max_training=400).where("lang <> lang_pred").count() == 0
    assert 300 < sizes[0] < 500


def test_unfit_documents_are_found_among_those_without_labels(spark):
    docs = spark.read.parquet(data("sf0.1") + "/documents.parquet")
    labels = spark.read.parquet(data("sf0.1") + "/labels.parquet")
    site = F.col("source"), F.concat_ws("/", "source", "lang")
    judged = judge_documents(docs, labels.where("doc_id % 3 <> 0"), *site).join(labels.where("doc_id % 3 = 0"), "doc_id")
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    n = judged.agg(
        F.count_if(bad), F.count_if(bad & ~F.col("keep")), F.count_if(~bad), F.count_if(~bad & ~F.col("keep"))
    ).first()
    assert n[1] > 0.93 * n[0] > 100 and n[3] < 0.01 * n[2]


def test_bad_sites_show_among_many_small_ones(spark):
    """Ten large hosts, two of them bad, one with a bad path, and thousands with one document each."""
    rnd, rows = random.Random(7), []
    for host in range(10):
        for i in range(400):
            path, bad = i % 4, 0.9 if host < 2 or (host == 5 and i % 4 == 0) else 0.01
            rows.append((f"h{host}", f"p{path}", 0.97 if rnd.random() < bad else 0.02))
    rows += [(f"small{i}", "p", 0.97 if rnd.random() < 0.03 else 0.02) for i in range(3000)]

    def strength(level, above):
        groups, ups = defaultdict(list), defaultdict(list)
        for r in rows:
            groups[r[:level]].append(r[2])
            ups[r[:above]].append(r[2])
        mean = {k: np.mean(v) for k, v in (groups | ups).items()}
        within = sum(np.var(v) * len(v) for v in groups.values()) / (len(rows) - len(groups))
        between = sum(len(v) * (mean[k] - np.mean(ups[k[:above]])) ** 2 for k, v in groups.items()) - (len(groups) - len(ups)) * within
        return within / (between / (len(rows) - sum(len(v) ** 2 / len(ups[k[:above]]) for k, v in groups.items()))), groups

    (host_strength, hosts), (path_strength, paths) = strength(1, 0), strength(2, 1)
    got = site_shares(spark.createDataFrame(rows, "host string, path string, alone double"), 0.1).collect()
    assert len(got) == len(rows)
    for r in got:
        h, p = hosts[(r.host,)], paths[(r.host, r.path)]
        host = (sum(h) - r.alone + 0.1 * max(1, host_strength)) / (len(h) - 1 + max(1, host_strength))
        path = (sum(p) - r.alone + host * max(1, path_strength)) / (len(p) - 1 + max(1, path_strength))
        assert (r.host_share, r.path_share) == pytest.approx((host, path))
        assert (r.path_share > 0.7) == (r.host in ("h0", "h1") or (r.host, r.path) == ("h5", "p0"))


def test_rows_with_null_or_repeated_ids_are_dropped_each_by_itself(spark):
    # Made-up texts: fit and unfit ones share no word.
    fit, unfit = "a calm walk along the river", "spam spam buy pills now"
    docs = spark.createDataFrame(
        [(i, unfit if i % 2 else fit, "s") for i in range(200)]
        + [(None, fit, "s"), (None, unfit, "s"), (900, fit, "s"), (900, unfit, "s")],
        "doc_id long, text string, source string",
    )
    labels = spark.range(200).selectExpr("id as doc_id", "cast(1 - id % 2 as int) as quality", "0 as toxic")
    kept = drop_unfit(docs, labels, F.col("source"), F.col("source")).where("doc_id is null or doc_id = 900")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, fit), (900, fit)]


def test_without_labels_or_texts_nothing_is_unfit(spark):
    rows = [(1, None, None), (1, None, None), (2, "", "s"), (3, "some words", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    kept = drop_unfit(docs, labels, F.col("source"), F.col("source"))
    assert kept.count() == 4 and kept.columns == docs.columns
    assert drop_unfit(docs.where("false"), labels, F.col("source"), F.col("source")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline_packs_what_its_stages_keep(spark, folder):
    pieces = corpus_pipeline.run(spark, data(folder))
    docs = spark.read.parquet(data(folder) + "/documents.parquet")
    kept = pieces.select("doc_id").distinct()
    assert 0.5 * docs.count() < kept.count() < docs.count() and kept.join(docs, "doc_id", "left_anti").count() == 0
