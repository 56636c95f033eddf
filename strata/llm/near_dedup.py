"""Groups documents whose word shingles nearly agree.

Two documents are linked when the Jaccard similarity of their shingle sets is
at least ``percent`` / 100; a group is everything reachable through links.

1. Every text gives its shingle set, a digest of it and a banded MinHash
   signature.  Documents with equal sets form a class that its least id stands
   for, so copies cost nothing further on.
2. Classes that share a band join a candidate cluster, found as components of
   the (document, band) graph.  Bands are chosen so that a pair at the
   threshold shares none with a probability of at most ``miss``.
3. Clusters are cut into blocks of bounded size and each pair of blocks is
   compared in one task: signatures batch by batch, dropping a pair as soon as
   the posterior probability that it reaches the threshold falls below
   ``miss``, then the full sets of the survivors.  Pairs already connected are
   skipped, and only links that connect something new leave the task, so a
   group of any size yields links in proportion to its members.
4. The components of those links are the groups.

Texts that are null, empty or without words link with nothing, nor do rows
without an id.  Rows with equal ids count as linked.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.columns import table
from strata.llm.shingles import minhash, minhash_family, shingle_set
from strata.operators.graph import linked_components
from strata.workdir import shared_dir

WORDS, PERCENT, MISS = 5, 80, 1e-5
MAX_HASHES, BATCH = 128, 16
BLOCK_DOCS, BLOCK_SHINGLES = 1500, 3_000_000


def banding(similarity: float, miss: float) -> tuple[int, int]:
    """(bands, rows): the most rows a band for which ``MAX_HASHES`` suffice."""
    best = (MAX_HASHES, 1)
    for rows in range(1, MAX_HASHES + 1):
        bands = math.ceil(math.log(miss) / math.log1p(-(similarity**rows))) if similarity < 1 else 1
        if bands * rows > MAX_HASHES:
            break
        best = (bands, rows)
    return best


def least_matches(n: int, similarity: float, miss: float) -> int:
    """The fewest equal hashes among ``n`` at which a pair still reaches
    ``similarity`` with a probability of ``miss``, from a uniform prior."""
    below = 0.0
    for m in range(n + 1):
        below += math.comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        if below >= miss:
            return m
    return n


def _sketches(words: int, bands: int, rows: int):
    family = minhash_family(bands * rows)
    mix = np.random.default_rng(2).integers(1, 1 << 63, (bands, rows), np.uint64) | np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys = [], [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                shingles = shingle_set(text.as_py(), words)
                sizes.append(len(shingles))
                if not len(shingles) or not doc_id.is_valid:
                    digests.append(None)
                    keys.append(None)
                    continue
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                banded = minhash(shingles, family).reshape(bands, rows).astype(np.uint64) * mix
                keys.append(banded.sum(axis=1, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "bands"],
            )

    return sketch


def _new_links(ids, blocks, texts, words: int, percent: int, miss: float, family) -> list[tuple[int, int]]:
    """Links that connect the documents of one block, or of two blocks with each other."""
    sets = [shingle_set(t, words) for t in texts]
    size = np.array([len(s) for s in sets])
    signatures = np.stack([minhash(s, family) for s in sets])
    steps = [(n, least_matches(n, percent / 100, miss)) for n in range(BATCH, signatures.shape[1] + 1, BATCH)]
    block, group, links = np.asarray(blocks), np.arange(len(sets)), []
    across = block.min() != block.max()
    for i in range(1, len(sets)):
        j = np.flatnonzero(group[:i] != group[i])
        if across:
            j = j[block[j] != block[i]]
        j = j[100 * np.minimum(size[j], size[i]) >= percent * np.maximum(size[j], size[i])]
        same = np.zeros(len(j), np.int64)
        for n, least in steps:
            same += (signatures[j, n - BATCH : n] == signatures[i, n - BATCH : n]).sum(axis=1)
            j, same = j[same >= least], same[same >= least]
        j = j[np.argsort(-same, kind="stable")]
        while len(j):
            other, j = j[0], j[1:]
            common = len(np.intersect1d(sets[i], sets[other], assume_unique=True))
            if 100 * common >= percent * (size[i] + size[other] - common):
                links.append((ids[i], ids[other]))
                group[group == group[other]] = group[i]
                j = j[group[j] != group[i]]
    return links


def _compare(words: int, percent: int, miss: float, n_hashes: int):
    """Streams rows sorted by comparison and yields the new links of each."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family = minhash_family(n_hashes)

        def links_of(rows: list) -> pa.RecordBatch:
            found = _new_links(*zip(*rows), words, percent, miss, family) if len(rows) > 1 else []
            return pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"]
            )

        current, rows = None, []
        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("cluster", "lo", "hi", "doc_id", "block", "text")]
            for cluster, lo, hi, *row in zip(*columns):
                if (cluster, lo, hi) != current:
                    yield links_of(rows)
                    current, rows = (cluster, lo, hi), []
                rows.append(row)
        yield links_of(rows)

    return compare


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, miss: float = MISS) -> DataFrame:
    """``docs`` (doc_id long, text) to (doc_id, n_shingles, component_id); the
    component is the least id reachable through links, itself included."""
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    bands, rows = banding(percent / 100, miss)
    sketches = docs.mapInArrow(
        _sketches(words, bands, rows), "doc_id long, n_shingles long, digest binary, bands array<long>"
    ).checkpoint(eager=True)

    classes = sketches.where(F.col("digest").isNotNull()).groupBy("digest").agg(F.min("doc_id").alias("first"))
    ids = classes.select(F.col("first").alias("doc_id")).distinct()
    keyed = sketches.join(ids, "doc_id", "left_semi").select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "key"))
    centres = keyed.groupBy("band", "key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last")
    together = linked_components(keyed.join(centres, ["band", "key"]).select(F.col("doc_id").alias("a"), "b"))
    clusters = together.select(F.col("id").alias("doc_id"), F.col("component").alias("cluster"))
    clusters = clusters.unionAll(clusters.select("cluster", "cluster").distinct())

    sized = clusters.join(sketches.groupBy("doc_id").agg(F.max("n_shingles").alias("n")), "doc_id")
    blocks = sized.groupBy("cluster").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = clusters.join(blocks, "cluster").select("doc_id", "cluster", block.alias("block"), others.alias("other")).select(
        "doc_id", "cluster", "block", F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi")
    )
    comparison = ["cluster", "lo", "hi"]
    links = (
        docs.join(placed, "doc_id")
        .repartition(*comparison)
        .sortWithinPartitions(*comparison, "doc_id")
        .mapInArrow(_compare(words, percent, miss, MAX_HASHES), "a long, b long")
    )
    groups = linked_components(links).select(F.col("id").alias("first"), "component")
    component = F.coalesce("component", "first", "doc_id").alias("component_id")
    classes = classes.join(groups, "first", "left")
    return sketches.join(classes, "digest", "left").select("doc_id", "n_shingles", component)


def drop_near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, miss: float = MISS) -> DataFrame:
    """``docs`` with only the least id of every group of near duplicates."""
    groups = near_duplicates(docs, words, percent, miss)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select([F.col(f"`{c}`") for c in docs.columns])


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group by three-word shingles at a similarity of 0.85, and whether it is the one to keep."""
    groups = near_duplicates(table(spark, data_dir, "documents"), words=3, percent=85)
    return groups.select("*", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
