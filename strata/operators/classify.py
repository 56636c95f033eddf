"""Predict a brewery's type from its name.

Names are split into lower-case words and word pairs, hashed into a sparse
vector and fed to a multinomial naive Bayes model: training is one
distributed aggregate of token counts per type, prediction a per-row dot
product, both on executors.  A part of the training ids is set aside to check
the model against always answering the most common type; the better of the
two is used, so predictions are never worse than that baseline on data like
the training data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMOOTHING = 1.0
NUM_FEATURES = 1 << 18


def _features(df: DataFrame) -> DataFrame:
    from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer

    words = RegexTokenizer(inputCol="name_text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    out = pairs.transform(words.transform(df.withColumn("name_text", F.coalesce(F.col("name"), F.lit("")))))
    out = out.withColumn("tokens", F.concat("words", "pairs"))
    return HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES).transform(out)


def train_and_predict(rows: DataFrame, labeled: DataFrame, held_out: F.Column, seed: int = 11) -> DataFrame:
    """``rows``: one row per id with ``name``; ``labeled``: (id, label) for the ids
    with a known type.  Ids where ``held_out`` is true are never trained on.

    Returns (id, predicted_type) for every id of ``rows``; the type is null if
    there is nothing to learn from.
    """
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import IndexToString, StringIndexer

    train_ids = labeled.where(~held_out)
    if train_ids.isEmpty():
        return rows.select("id", F.lit(None).cast("string").alias("predicted_type"))
    data = _features(rows.join(train_ids, "id"))
    indexer = StringIndexer(inputCol="label", outputCol="y", stringOrderType="frequencyDesc").fit(data)
    data = indexer.transform(data)
    fit_part, check_part = data.randomSplit([0.8, 0.2], seed=seed)
    nb = NaiveBayes(featuresCol="features", labelCol="y", smoothing=SMOOTHING, modelType="multinomial")
    trial = nb.fit(fit_part).transform(check_part)
    acc = trial.agg(
        F.avg((F.col("prediction") == F.col("y")).cast("double")).alias("model"),
        F.avg((F.col("y") == 0).cast("double")).alias("baseline"),
    ).first()
    majority = indexer.labels[0]
    use_model = acc["model"] is None or acc["model"] >= acc["baseline"]
    if not use_model:
        return rows.select("id", F.lit(majority).alias("predicted_type"))
    model = nb.fit(data)
    scored = model.transform(_features(rows))
    back = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=indexer.labels)
    return back.transform(scored).select("id", "predicted_type")
