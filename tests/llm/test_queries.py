"""The stored-table queries of the corpus against plain Python, over small tables that the tests make up."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm import decontaminate, language, line_dedup, near_dedup, packing, sharding, token_counts, token_files, topk
from strata.llm.tokenizing import tokenizer_file
from tests.llm.test_text_operators import line_key, shingles

SCHEMA = "doc_id long, text string, lang string, source string, length int"


def sentence(rnd, letters, n):
    return " ".join("".join(rnd.choices(letters, k=rnd.randrange(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents in two made-up languages, with copies, shared lines, leaks and odd texts."""
    rnd = random.Random(12)
    out = [sentence(rnd, letters, rnd.randrange(20, 90)) for _ in range(90) for letters in ("aeioulmnr", "kzwyxtpjg")]
    shared = sentence(rnd, "abcdef", 9)
    out += [t + "\n " + shared.upper() + "\t\nend" for t in out[:4]] + out[4:8] + [out[9] + " more"]
    return out + [None, "", " \n", "123 !?", "É́ \U0001f600", " ".join(out[:40])]


@pytest.fixture(scope="module")
def items(texts):
    """Benchmark items of all lengths, most of them passages of the documents with some words replaced."""
    rnd, out = random.Random(13), [None, "", "two words"]
    for n in (4, 5, 6, 7, 8, 10, 12, 13, 14, 20, 45):
        for changes in (0, 1, 3, 4):
            words = (texts[rnd.randrange(150)] + " " + sentence(rnd, "qv", 60)).split()[5 : 5 + n]
            for at in rnd.sample(range(n), changes):
                words[at] = "replaced"
            out.append(" ".join(words))
    return out


@pytest.fixture(scope="module")
def folder(spark, texts, items, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(3 * i, t, None if i % 9 == 0 or i >= 180 else "ab"[i % 2], "s", i) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids_of(name, texts):
    encode = Tokenizer.from_str(tokenizer_file(name)).encode
    return {3 * i: encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def rows_of(df, *names):
    assert df.columns[: len(names)] == list(names)
    return df.select(*names).collect()


def test_nearest_embeddings(spark, tmp_path):
    rnd = random.Random(5)
    vectors = {i: [rnd.choice([-1.0, -0.51, 0.013, 0.25, 0.9]) for _ in range(6)] for i in range(70)}
    vectors |= {80: None, 81: [1.0, None] + [0.0] * 4, 82: [math.nan] * 6, 100: [math.inf] * 6, 120: [0.1] * 6}
    spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in vectors.items() if i < 80 or i == 120}
    want = []
    for q in (0, 20, 40, 60, 120):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:20], 1)]
    assert sorted(map(tuple, rows_of(topk.nearest_embeddings(spark, str(tmp_path)), "query_id", "rank", "vec_id", "score"))) == want


def test_document_token_counts(spark, folder, texts):
    ids = ids_of("byte_bpe_50k.json", texts)
    got = rows_of(token_counts.document_token_counts(spark, folder), "doc_id", "n_bytes", "n_tokens", "over_limit")
    assert sorted(map(tuple, got)) == [
        (3 * i, len((t or "").encode()), len(ids[3 * i]), len(ids[3 * i]) > 1024) for i, t in enumerate(texts)
    ]
    assert any(r.over_limit for r in got)


def test_token_files_by_document(spark, folder, texts):
    want, start = [], 0
    for doc_id, ids in ids_of("word_bpe_49k.json", texts).items():
        want.append((doc_id, start, len(ids) + 1, crc([*ids, 1])))
        start += len(ids) + 1
    got = token_files.token_file_digest(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32")
    assert sorted(map(tuple, got.collect())) == want


def test_line_dedup_digest(spark, folder, texts):
    holders = defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            holders[line_key(line)].add(i)
    want = []
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(line_key(x)) < 20 or len(holders[line_key(x)]) < 3 or max(holders[line_key(x)]) == i]
        want.append((3 * i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    got = rows_of(line_dedup.line_dedup_digest(spark, folder), "doc_id", "n_lines", "n_dropped", "kept_sha256")
    assert sorted(map(tuple, got)) == want and any(w[2] for w in want)


def test_near_duplicate_groups(spark, folder, texts):
    sets = [shingles(t, 3) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = rows_of(near_dedup.near_duplicate_groups(spark, folder), "doc_id", "n_shingles", "component_id", "kept")
    assert sorted(map(tuple, got)) == [(3 * i, len(s), 3 * g, i == g) for i, (s, g) in enumerate(zip(sets, group))]


def test_benchmark_leaks_match_every_alignment(spark, folder, texts, items):
    want, docs = set(), [(t or "").split() for t in texts]
    for n, item in enumerate(items):
        item = (item or "").split()
        width = min(13, len(item))
        enough = width - (3 if len(item) >= 8 else 0)
        for i, doc in enumerate(docs if len(item) >= 5 else []):
            # Made-up words rarely repeat, so only places where some word agrees need a look.
            for at in {d - k for k, word in enumerate(item) for d, other in enumerate(doc) if word == other}:
                equal = [0 <= at + k < len(doc) and doc[at + k] == word for k, word in enumerate(item)]
                best = max(sum(equal[k : k + width]) for k in range(len(item) - width + 1))
                if best >= enough:
                    want.add((3 * i, n, at, best))
    got = rows_of(decontaminate.benchmark_leaks(spark, folder), "doc_id", "item_id", "doc_word", "equal_words")
    assert sorted(map(tuple, got)) == sorted(want)
    assert {len(items[n].split()) for _, n, _, _ in want} == {5, 6, 7, 8, 10, 12, 13, 14, 20, 45}


def test_document_languages(spark, folder, texts):
    got = {r.doc_id: r for r in rows_of(language.document_languages(spark, folder), "doc_id", "held_out", "lang_pred", "score")}
    assert len(got) == len(texts)
    for doc_id, r in got.items():
        assert r.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1
        letters = any(c.isalpha() for c in texts[doc_id // 3] or "")
        assert r.lang_pred in (("a", "b") if letters else ("und",))
    assert [i for i in range(180) if got[3 * i].lang_pred != "ab"[i % 2]] == []


def test_document_shards(spark, folder, texts):
    got = rows_of(sharding.document_shards(spark, folder), "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
    slots = defaultdict(list)
    for r in got:
        text = (texts[r.doc_id // 3] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(text) + 16, zlib.crc32(text), "key")
        assert 0 <= r.shard < 40 and r.grown_shard in (r.shard, 40)
        slots[r.shard].append(r.slot)
    assert len(got) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_packed_document_pieces(spark, folder, texts):
    ids = {doc_id: [*x, 0] for doc_id, x in ids_of("byte_bpe_50k.json", texts).items()}
    names = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    got = packing.packed_document_pieces(spark, folder).select(*names).collect()
    pieces, sequences = defaultdict(int), defaultdict(int)
    for r in sorted(got, key=lambda r: (r.doc_id, r.start)):
        assert r.start == pieces[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == crc(ids[r.doc_id][r.start : r.start + r.length])
        pieces[r.doc_id] += r.length
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences[r.sequence_id]
        sequences[r.sequence_id] += r.length
    assert pieces == {doc_id: len(x) for doc_id, x in ids.items()} and max(sequences.values()) <= 1024
