"""Finds documents unfit for training: junk and abuse.

A document's own evidence comes from a linear classifier over hashed words,
word beginnings, word ends and how much the text repeats itself, fitted on a
balanced sample of labelled documents, of which only features count whose
frequency surely differs between fit and unfit ones.  It is a likelihood ratio: how much more
probable the text is among unfit documents than among fit ones.

The prior comes from the other documents found at the same place.  The unfit
share of every path shrinks towards that of its host and a host's towards the
overall share, the more the fewer documents there are.  How strongly each level
shrinks is estimated from how much its shares differ beyond what the spread of
single documents explains.  Evidence and prior give the posterior probability
that the document is unfit.

A text without words gives no evidence, so its prior decides; without labels
nothing is unfit.  A null host or path is a place like any other.  Every row
is judged by itself, so repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.columns import table, without_rows
from strata.llm.sampling import balanced_sample
from strata.llm.shingles import Words
from strata.sources.sizing import broadcast_if_small
from strata.workdir import shared_dir

BUCKETS = 1 << 18
MAX_TRAINING = 6000
# Standard errors by which a feature's frequencies must differ.
SURE = 3.0
ROUNDS, RATE, DECAY = 100, 0.5, 1e-4
THRESHOLD = 0.5
MAX_EVIDENCE = 12.0
MOST_STRENGTH, LEAST_SHARE = 1e6, 1e-6


def text_features(text: str) -> np.ndarray:
    """The distinct hashed features of a text."""
    words = Words(text.encode("utf-8", "surrogatepass"))
    whole = words.hashes()
    if not len(whole):
        return np.zeros(0, np.int32)
    begins = words.hashes(words.start, np.minimum(words.start + 4, words.end)) + np.uint64(1)
    ends = words.hashes(np.maximum(words.end - 2, words.start), words.end) + np.uint64(2)
    # One feature for each level that the share of distinct words stays below.
    variety = np.arange(20 * len(np.unique(whole)) // len(whole), 20, dtype=np.uint64)
    hashes = np.concatenate([whole, begins, ends]) >> np.uint64(64 - BUCKETS.bit_length() + 1)
    return np.unique(np.concatenate([hashes, variety])).astype(np.int32)


def _features(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: text_features(t or "").tobytes())


def telling(features: list[np.ndarray], kinds: np.ndarray) -> np.ndarray:
    """Marks the features whose frequency surely differs between fit documents
    (kind 0) and those of any other kind."""

    def counted(kind: int) -> tuple[np.ndarray, int]:
        held = [f for f, k in zip(features, kinds) if k == kind]
        return np.bincount(np.concatenate(held), minlength=BUCKETS) + 0.5, len(held) + 1

    (b, m), chosen = counted(0), np.zeros(BUCKETS, bool)
    for kind in set(kinds.tolist()) - {0}:
        a, n = counted(kind)
        chosen |= np.abs(np.log(a / n) - np.log(b / m)) >= SURE * np.sqrt(1 / a + 1 / b)
    return chosen


def fit(features: list[np.ndarray], kinds: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression over the telling features
    that tells fit documents (kind 0) from all others; both sides weigh the same."""
    weights, bias, unfit = np.zeros(BUCKETS, np.float32), 0.0, kinds > 0
    if unfit.all() or not unfit.any():
        return weights, bias
    chosen = telling(features, kinds)
    features = [f[chosen[f]] for f in features]
    share = np.where(unfit, 0.5 / unfit.mean(), 0.5 / (1 - unfit.mean())) / len(unfit)
    flat, text = np.concatenate(features), np.repeat(np.arange(len(features)), [len(f) for f in features])
    squares, bias_squares = np.full(BUCKETS, 1e-8), 1e-8
    for _ in range(ROUNDS):
        margin = np.bincount(text, weights[flat], len(features)) + bias
        error = (1 / (1 + np.exp(-margin)) - unfit) * share
        slope = np.bincount(flat, error[text], BUCKETS) + DECAY * weights
        squares += slope**2
        bias_squares += error.sum() ** 2
        weights -= (RATE * slope / np.sqrt(squares)).astype(np.float32)
        bias -= RATE * error.sum() / np.sqrt(bias_squares)
    return weights, bias


def _evidence(weights: np.ndarray, bias: float):
    @F.pandas_udf("double")
    def evidence(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = [text_features(t or "") for t in texts]
            yield pd.Series([weights[f].sum() + bias if len(f) else 0.0 for f in found], dtype=float)

    return evidence


def _strength(groups: DataFrame) -> float:
    """How many documents the share of the group above is worth to a group.

    ``groups`` holds the number, sum and sum of squares of the documents'
    probabilities of every group, and number and sum of the group above it.  The
    ratio of the variance within groups to that between them is returned.
    """
    n, total, up_n, up_total = (F.col(c) for c in ("n", "total", "up_n", "up_total"))
    r = groups.agg(
        F.count(F.lit(1)).alias("groups"), F.sum("n").alias("docs"), F.sum(F.col("squares") - total * total / n).alias("within"),
        F.sum(n * F.pow(total / n - up_total / up_n, 2)).alias("between"), F.sum(n * n / up_n).alias("lost"), F.sum(n / up_n).alias("above"),
    ).first()
    if not r.groups or r.docs - r.lost < 1e-9:
        return MOST_STRENGTH
    within = r.within / max(r.docs - r.groups, 1)
    between = (r.between - (r.groups - r.above) * within) / (r.docs - r.lost)
    return float(np.clip(within / between, 1, MOST_STRENGTH)) if between > 0 else MOST_STRENGTH


def site_shares(scored: DataFrame, overall: float) -> DataFrame:
    """``scored`` (host, path, ``alone``: a document's probability by itself) with the
    unfit shares of host and path as the other documents there tell them."""
    paths = scored.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("n"), F.sum("alone").alias("total"), F.sum(F.col("alone") * F.col("alone")).alias("squares")
    )
    hosts = paths.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")])
    hosts = broadcast_if_small(hosts, materialize=True)
    whole = hosts.agg(F.sum("n"), F.sum("total")).first()
    host_strength = _strength(hosts.withColumns({"up_n": F.lit(whole[0] or 1), "up_total": F.lit(whole[1] or 0.0)}))
    above = hosts.select("host", F.col("n").alias("up_n"), F.col("total").alias("up_total"))
    paths = broadcast_if_small(paths.join(above, "host"), materialize=True)
    path_strength = _strength(paths)
    others = lambda total, n, strength, towards: (F.col(total) - F.col("alone") + towards * strength) / (F.col(n) - 1 + strength)
    placed = scored.join(paths, ["host", "path"]).withColumn("host_share", others("up_total", "up_n", host_strength, F.lit(overall)))
    placed = placed.withColumn("path_share", others("total", "n", path_strength, F.col("host_share")))
    # Rounding may leave a share outside of the range of probabilities.
    inside = lambda c: F.greatest(F.lit(LEAST_SHARE), F.least(F.lit(1 - LEAST_SHARE), F.col(c)))
    placed = placed.withColumns({c: inside(c) for c in ("host_share", "path_share")})
    return placed.drop("n", "total", "squares", "up_n", "up_total")


def judge_documents(
    docs: DataFrame, labels: DataFrame, host: Column, path: Column, max_training: int = MAX_TRAINING,
    row: Column | None = None,
) -> DataFrame:
    """``docs`` (doc_id, text and the columns of ``host`` and ``path``) to doc_id,
    ``evidence`` (log likelihood ratio), ``host_share`` and ``path_share`` (the
    unfit shares, shrunken and without the document itself), ``unfit`` (posterior probability) and ``keep``; with
    ``row``, a column of ``docs``, also that as ``row``.

    ``labels`` (doc_id, quality, toxic): a document with quality 0 or toxic 1 is unfit.
    """
    shared_dir(docs.sparkSession)
    unfit = F.coalesce((F.col("quality") == 0) | (F.col("toxic") == 1), F.lit(False))
    kinds = labels.groupBy("doc_id").agg(F.max(F.when(F.col("toxic") == 1, 2).when(unfit, 1).otherwise(0)).alias("kind"))
    # Only the texts of sampled ids move; there are about max_training ids, so they can be broadcast.
    chosen = balanced_sample(kinds.join(docs.select("doc_id"), "doc_id", "left_semi"), "kind", max_training)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    features = sample.select("doc_id", "kind", F.pandas_udf(_features, "binary")("text").alias("f"))
    rows = features.groupBy("doc_id", "kind").agg(F.max("f").alias("f")).collect()
    weights, bias = fit([np.frombuffer(r.f, np.int32) for r in rows], np.array([r.kind for r in rows], int))
    overall = labels.agg(F.coalesce(F.avg(unfit.cast("double")), F.lit(0.0))).first()[0]
    overall = min(max(overall, LEAST_SHARE), 1 - LEAST_SHARE)
    odds = lambda p: F.log(p / (1 - p))
    sure = lambda log_odds: 1 / (1 + F.exp(-log_odds))

    evidence = F.greatest(F.lit(-MAX_EVIDENCE), F.least(F.lit(MAX_EVIDENCE), F.col("evidence")))
    scored = docs.select(
        "doc_id", F.coalesce(host.cast("string"), F.lit("")).alias("host"), F.coalesce(path.cast("string"), F.lit("")).alias("path"),
        _evidence(weights, bias)("text").alias("evidence"), *([] if row is None else [row.alias("row")]),
    ).withColumn("evidence", evidence).checkpoint(eager=True)
    alone = scored.withColumn("alone", sure(F.col("evidence") + odds(F.lit(overall))))
    judged = site_shares(alone, overall).withColumn("unfit", sure(F.col("evidence") + odds(F.col("path_share"))))
    return judged.select(
        "doc_id", "evidence", "host_share", "path_share", "unfit", (F.col("unfit") < THRESHOLD).alias("keep"),
        *([] if row is None else ["row"]),
    )


def drop_unfit(docs: DataFrame, labels: DataFrame, host: Column, path: Column) -> DataFrame:
    """``docs`` without the documents judged unfit.

    Each row goes or stays by its own judgement, also if its id is null or repeated.
    """
    # All that a judgement depends on; a null counts as empty there too.
    row = F.xxhash64(*[F.coalesce(c.cast("string"), F.lit("")) for c in (F.col("text"), host, path)])
    unfit = judge_documents(docs, labels, host, path, row=row).where(~F.col("keep"))
    return without_rows(docs, row, unfit.select(F.col("doc_id").alias("gone_id"), F.col("row").alias("gone_row")))


def source_and_section() -> tuple[Column, Column]:
    """Host and path of ``documents``: the source, and its documents of one language."""
    return F.col("source"), F.concat_ws("/", "source", "lang")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's evidence, site shares and posterior probability of being unfit."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    return judge_documents(docs, labels, *source_and_section())
