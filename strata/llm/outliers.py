"""Rejects texts whose statistics lie far from those of their language and source.

Two base rules reject texts with fewer than ``LEAST_WORDS`` words, or with more
than ``MOST_REPEATED`` percent of them in repeated passages.  For all others
length, word length and the shares of symbols, repeated lines and repeated words
form a vector.  Where the vectors of a language and source lie is estimated
robustly: by the centre and covariance of the ``CORE`` share of them whose
covariance has the least determinant.  It is found by concentration steps, from
medians and quartiles on: distances from the present estimate choose the nearest
vectors, and these give the next estimate.  All documents take part in every
step, as grouped aggregates, so a source may hold any share of them.  A text is
rejected if its Mahalanobis distance is beyond ``CUT``.

Sources with fewer than ``LEAST_GROUP`` documents of a language are judged
together with the other such ones of that language, and these, if still too few,
with those of all languages; the last are kept if they are too few as well.  A
null language or source is a value like any other.  A null or empty text has no
words and is rejected; texts may have any length.  Every row counts and is judged
by itself, repeated ones too, and an empty table gives none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.columns import table
from strata.llm.word_ids import WordIds, text_blocks
from strata.sources.sizing import broadcast_if_small
from strata.workdir import shared_dir

LEAST_WORDS, MOST_REPEATED = 20, 30
SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words of a repeated passage

# Standard deviations that every statistic is granted, whatever its estimate, in the order of _vector.
GRANTED = np.array([0.1, 0.08, 0.05, 0.2, 0.2])
# The covariance of the nearest CORE of a normal distribution in five dimensions is this much too small.
CORE, CONSISTENCY = 0.75, 1.412
# Squared distance beyond which one in 10,000 vectors of a normal distribution lies.
CUT = 25.7
STEPS, LEAST_GROUP = 5, 100

_byte = np.arange(256)
_IN_WORD = ((_byte & 0xC0) != 0x80) & ~np.isin(_byte, [9, 10, 11, 12, 13, 32])  # first byte of a character
_SYMBOL = np.isin(_byte, list(SYMBOLS.encode()))

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]


def repeated_words(block: WordIds) -> np.ndarray:
    """Per text, its words in passages of ``WINDOW`` words that it holds more than once."""
    names, size = block.ids.astype(np.int64), len(block.ids)
    for step in (1, 2, 4):  # equal names: equal passages of twice as many words
        names = np.unique(names[:-step] * size + names[step:], return_inverse=True)[1] if len(names) > step else names[:0]
    text = np.repeat(np.arange(len(block.counts)), block.counts + 1)[: len(names)]
    _, name, times = np.unique(names * len(block.counts) + text, return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[name] > 1)
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, again, 1)
    np.add.at(change, again + WINDOW, -1)
    before = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
    return before[block.first + block.counts] - before[block.first]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_blocks(batch):
            block, data = WordIds(texts), np.frombuffer(b"".join(texts), np.uint8)
            ends = np.cumsum([0] + [len(t) for t in texts])
            total = lambda kind: np.diff(np.concatenate([[0], np.cumsum(kind[data])])[ends])
            lines = [[line for line in t.split(b"\n") if line.strip()] for t in texts]
            n_lines = np.array([len(x) for x in lines])
            again = n_lines - np.array([len(set(x)) for x in lines])
            counts = [block.counts, total(_IN_WORD), total(_SYMBOL), again, repeated_words(block), n_lines]
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], rows["lang"], rows["source"], *[pa.array(c, pa.int64()) for c in counts]],
                ["doc_id", "lang", "source", *COUNTS],
            )


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, lang, source) to doc_id, lang, source and, per text,
    words, characters in words, symbols, lines equal to an earlier one, words in
    repeated passages, and lines with a word."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *[F.col(c).cast("string").alias(c) for c in ("text", "lang", "source")])
    return rows.mapInArrow(_count, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))


def _vector() -> list[Column]:
    words, chars = F.col("n_words"), F.col("word_chars")
    return [
        F.log(words), F.log(chars / words), F.sqrt(F.col("n_symbols") / chars),
        F.sqrt(F.col("n_dup_lines") / F.col("n_lines")), F.sqrt(F.col("n_repeat_words") / words),
    ]


N = len(GRANTED)


def _inverses(covariances: pd.Series) -> pd.Series:
    full = lambda c: np.reshape(c, (N, N)) * CONSISTENCY + np.diag(GRANTED**2)
    return covariances.map(lambda c: np.linalg.inv(full(c)).ravel())


def _inverse(covariance: Column | str) -> Column:
    return F.pandas_udf(_inverses, "array<double>")(covariance)


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from ``centre`` by the matrix ``inverse``."""
    off = [F.col("x")[i] - F.col("centre")[i] for i in range(N)]
    return sum(off[i] * off[j] * F.col("inverse")[i * N + j] for i in range(N) for j in range(N))


def _first_estimate(rows: DataFrame) -> DataFrame:
    quartiles = rows.groupBy("pool").agg(*[
        F.percentile_approx(F.col("x")[i], F.array(*map(F.lit, (0.25, 0.5, 0.75))), 1000).alias(f"q{i}") for i in range(N)
    ])
    variance = lambda i: F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2)  # of a normal distribution
    spread = F.array(*[variance(i) if i == j else F.lit(0.0) for i in range(N) for j in range(N)])
    return quartiles.select("pool", F.array(*[F.col(f"q{i}")[1] for i in range(N)]).alias("centre"), _inverse(spread).alias("inverse"))


def _estimate(rows: DataFrame) -> DataFrame:
    x = [F.col("x")[i] for i in range(N)]
    moments = rows.groupBy("pool").agg(
        F.array(*map(F.avg, x)).alias("centre"), F.array(*[F.covar_pop(a, b) for a in x for b in x]).alias("spread")
    )
    return moments.select("pool", "centre", _inverse("spread").alias("inverse"))


def robust_estimates(rows: DataFrame) -> DataFrame:
    """``rows`` (pool, x) to pool, ``centre`` and the ``inverse`` covariance of its core."""
    estimates = broadcast_if_small(_first_estimate(rows), materialize=True)
    for _ in range(STEPS):
        placed = rows.join(estimates, "pool").select("pool", "x", _distance().alias("distance"))
        limits = placed.groupBy("pool").agg(F.percentile_approx("distance", CORE, 1000).alias("limit"))
        core = placed.join(broadcast_if_small(limits, materialize=True), "pool").where("distance <= limit")
        estimates = broadcast_if_small(_estimate(core), materialize=True)
    return estimates


def _pools(counted: DataFrame) -> DataFrame:
    """The pool in which each language and source (``site``) is judged, where there is one."""
    sizes = counted.groupBy("site", F.to_json(F.struct("lang")).alias("rest")).agg(F.count(F.lit(1)).alias("n"))
    few = lambda n: F.when(F.col(n) < LEAST_GROUP, F.col(n))
    rests = sizes.groupBy("rest").agg(F.sum(few("n")).alias("n_rest"))
    last = rests.agg(F.coalesce(F.sum(few("n_rest")), F.lit(0))).first()[0]
    pool = F.when(F.col("n") >= LEAST_GROUP, F.col("site")).when(F.col("n_rest") >= LEAST_GROUP, F.col("rest"))
    if last >= LEAST_GROUP:
        pool = F.coalesce(pool, F.lit("all"))
    return sizes.join(rests, "rest").select("site", pool.alias("pool")).where("pool is not null")


def judge_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, lang, source) to their counts, ``base_failed``, the
    squared ``distance`` from their language and source, null where there is none,
    and ``kept``."""
    shared_dir(docs.sparkSession)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    counted = text_counts(docs).withColumn("base_failed", failed).checkpoint(eager=True)
    counted = counted.withColumn("site", F.to_json(F.struct("lang", "source")))
    passed = counted.where(~F.col("base_failed"))
    pools = broadcast_if_small(_pools(passed), materialize=True)
    vectors = passed.join(pools, "site").select("pool", F.array(*_vector()).alias("x"))
    estimates = broadcast_if_small(pools.join(robust_estimates(vectors), "pool"), materialize=True)
    judged = counted.join(estimates, "site", "left").withColumn("x", F.when(~F.col("base_failed"), F.array(*_vector())))
    return judged.select(
        "doc_id", *COUNTS[:-1], "base_failed", (~F.col("base_failed") & F.coalesce(_distance() <= CUT, F.lit(True))).alias("kept"),
        "lang", "source", _distance().alias("distance"),
    )


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts, whether it fails the base rules, and whether it stays."""
    return judge_statistics(table(spark, data_dir, "documents")).drop("lang", "source")
