"""Weighted rendezvous hashing of records over shards.

Every record scores each shard from a hash of its key and the shard number,
and goes to the shard with the highest score.  A shard's score does not depend
on the other shards, so adding one moves only the records it wins, about its
share of the total weight, and removing one moves only its own records.  With
weight ``w`` and a uniform ``u`` in (0, 1) the score is ``-w / ln(u)``, which
gives each shard records in proportion to its weight.

Records also get a slot in their shard, gapless from 0.  Slots are numbered in
buckets of a bounded number of records, and each bucket starts where the
buckets before it end, so no task ever holds a whole shard.

A null key is a key like any other: such records all go to one shard.  Rows
with equal keys share a shard and take separate slots.  A null text has no
bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.columns import free_names, table, text_bytes

BUCKET_ROWS = 50_000
RECORD_OVERHEAD = 16


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins ``key``; ``weights`` holds one positive weight a shard."""

    def score(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
        return F.struct((F.lit(-float(weight)) / F.ln(uniform)).alias("score"), F.lit(shard).alias("shard"))

    if len(weights) == 1:
        return F.lit(0)
    return F.greatest(*[score(i, w) for i, w in enumerate(weights)])["shard"]


def shard_records(records: DataFrame, key: str, weights: Sequence[float], bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``records`` with ``shard`` (int) and ``slot`` (long, gapless from 0 in each shard).

    They replace columns of these names.
    """
    records = records.drop("shard", "slot")
    bucket, first = free_names(records, "bucket", "first")
    # The bucket depends on the whole row, so that rows with equal keys spread as well.
    n_buckets = max(1, records.count() // (bucket_rows * len(weights)) + 1)
    spread = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in records.columns], F.lit(-1)), F.lit(n_buckets))
    placed = records.select("*", shard_of(F.col(key), weights).alias("shard"), spread.alias(bucket))
    sizes = placed.groupBy("shard", bucket).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", bucket, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(first))
    within = Window.partitionBy("shard", bucket).orderBy(F.col(key))
    numbered = placed.withColumn("slot", (F.row_number().over(within) - 1).cast("long"))
    return numbered.join(starts, ["shard", bucket]).select(
        *[F.col(f"`{c}`") for c in records.columns], "shard", (F.col("slot") + F.col(first)).alias("slot")
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard and slot by its id, and its shard if there were one more."""
    text = F.col("text")
    docs = table(spark, data_dir, "documents").select(
        "doc_id",
        (text_bytes(text) + RECORD_OVERHEAD).alias("size"),
        F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8")).alias("text_crc32"),
    )
    return shard_records(docs, "doc_id", [1.0] * shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        shard_of(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
    )
