"""Language identification with error-correcting output codes.

Each language gets a codeword of bits, and one binary classifier a bit learns
from hashed byte trigrams on which side a text's language lies.  A text gets
the language whose codeword has the least loss, where a bit counts the more
the surer its classifier is, so a few wrong bits are corrected.  Texts for
which two codewords lie about equally near are flagged as ambiguous.

The classifiers are fitted on a balanced sample of at most about
``max_training`` labelled texts; every text is read whole, for training and
for prediction.  Texts that are null or have no letter are ``und``, as is every
text if there was nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.columns import table
from strata.llm.sampling import balanced_sample

BUCKETS = 4096
MAX_TRAINING = 2000
RIDGE, SHARPNESS, AMBIGUOUS = 0.05, 8.0, 0.6
UNKNOWN = "und"


def codewords(n: int, seed: int = 3) -> np.ndarray:
    """``n`` codewords of +1 and -1: every split of few languages, else random splits."""
    if n <= 5:
        splits = np.arange(1, max(2, 1 << (n - 1)))
        return np.where(splits >> np.arange(n)[:, None] & 1, 1, -1)
    bits = 15 + 5 * n.bit_length()
    drawn = (np.random.default_rng([seed, i]).choice((-1, 1), (n, bits)) for i in range(32))
    return max(drawn, key=lambda code: -(code @ code.T - 2 * bits * np.eye(n)).max())


def trigram_profile(text: str) -> np.ndarray:
    """Square roots of the hashed trigram shares of a text; its length is 1."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(BUCKETS, np.float32)
    grams = (data[:-2] << np.uint32(16)) + (data[1:-1] << np.uint32(8)) + data[2:]
    buckets = (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    return np.sqrt(np.bincount(buckets, minlength=BUCKETS) / len(grams)).astype(np.float32)


def _profiles(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: trigram_profile(t).astype(np.float16).tobytes())


def fit_bits(profiles: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Ridge regression of each bit; the last row holds the intercepts."""
    x = np.hstack([profiles, np.ones((len(profiles), 1), np.float32)])
    weights = np.linalg.solve(x @ x.T + RIDGE * np.eye(len(x), dtype=np.float32), targets.astype(np.float32))
    return x.T @ weights


def decode(margins: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Shares of belief, one row a text and one column a language."""
    loss = np.exp(-margins[:, None, :] * code[None]).mean(axis=2)
    belief = np.exp(SHARPNESS * (loss.min(axis=1, keepdims=True) - loss))
    return belief / belief.sum(axis=1, keepdims=True)


def predict_languages(docs: DataFrame, training: DataFrame, max_training: int = MAX_TRAINING) -> DataFrame:
    """``docs`` (text and any other columns) with ``lang_pred``, ``score`` (0 to 1)
    and ``ambiguous``, which replace columns of these names; learns from
    ``training`` (doc_id, text, lang)."""
    docs = docs.drop("lang_pred", "score", "ambiguous")
    # With their ids, copies of a text are drawn one by one.
    labelled = training.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sample = balanced_sample(labelled, "lang", max_training).select("lang", F.pandas_udf(_profiles, "binary")("text").alias("p")).collect()
    languages = sorted({r.lang for r in sample})
    if not languages:
        return docs.select("*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    code = codewords(len(languages))
    profiles = np.stack([np.frombuffer(r.p, np.float16) for r in sample]).astype(np.float32)
    weights = fit_bits(profiles, code[[languages.index(r.lang) for r in sample]])
    names = np.array(languages, object)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            margins = [trigram_profile(t or "") @ weights[:-1] + weights[-1] for t in texts]
            belief = decode(np.stack(margins), code) if margins else np.zeros((0, len(names)))
            yield pd.DataFrame({"lang": names[belief.argmax(axis=1)], "score": belief.max(axis=1).astype(float)})

    found = docs.withColumn("lang_pred", predict("text"))
    known: Column = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    score = F.when(known, F.col("lang_pred.score")).otherwise(0.0)
    return found.select(
        *[F.col(f"`{c}`") for c in docs.columns],
        F.when(known, F.col("lang_pred.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        score.alias("score"),
        (score < AMBIGUOUS).alias("ambiguous"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out of training."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    return predict_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), docs.where(~held_out)).drop("text")
