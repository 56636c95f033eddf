"""Prepares a corpus of documents for language-model training, stage by stage.

Each stage takes all documents that the one before it kept.  The last one
returns the packed token sequences.  Stages store their results, so a failed
run costs at most one stage and no plan spans the whole pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.columns import table
from strata.llm.decontaminate import decontaminate
from strata.llm.line_dedup import drop_shared_lines
from strata.llm.near_dedup import drop_near_duplicates
from strata.llm.packing import pack_documents
from strata.llm.quality import drop_unfit, source_and_section
from strata.llm.tokenizing import tokenizer_file
from strata.workdir import new_work_dir


def fit_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops junk and abuse."""
    return drop_unfit(docs, table(spark, data_dir, "labels"), *source_and_section())


def without_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops lines that at least three documents share, but for one copy; every document stays."""
    kept = drop_shared_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    return decontaminate(docs, table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the token ids of the documents that are left."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", fit_documents),
    ("line dedup", without_shared_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the stored documents and returns the last result."""
    folder = new_work_dir(spark, "corpus")
    rows = table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, rows, data_dir).write.parquet(path)
        rows = spark.read.parquet(path)
    return rows
