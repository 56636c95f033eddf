"""Stores token ids as ORC files in document order and reads them back.

ORC keeps the ids in run-length and bit-packed integer streams, and its row
index and Bloom filters on ``doc_id`` let readers skip stripes and row groups
without the document they look for.  Stripes can be read in parallel.

Documents are range-partitioned and sorted by id before they are encoded, so
files, and rows in them, follow the order of ids.  Each row says in which
segment (file) it lies and how many ids of the segment stand before it; the
position in the whole corpus follows from the segments' totals, one row a file.

A null text has no ids of its own, only the end id.  Rows without an id come
first.  The order of rows with equal ids follows their texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.columns import table
from strata.llm.tokenizing import tokenizer_file, word_ids
from strata.workdir import new_work_dir

END_ID = 1
SCHEMA = "doc_id long, segment int, start long, n_tokens long, ids array<int>"
SLICE = 1024


def _encoded(contents: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, segment, before = word_ids(contents), TaskContext.get().partitionId(), 0
        for whole in batches:
            for batch in (whole.slice(i, SLICE) for i in range(0, len(whole), SLICE)):
                text = pc.fill_null(batch["text"], "")
                ids, ends = pieces.texts(pc.split_pattern(pc.replace_substring(text, "\n", " "), " "))
                ids = np.insert(ids, ends, end_id)
                ends = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"],
                        pa.array(np.full(len(batch), segment, np.int32)),
                        pa.array(before + ends[:-1]),
                        pa.array(np.diff(ends)),
                        pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids)),
                    ],
                    ["doc_id", "segment", "start", "n_tokens", "ids"],
                )
                before += int(ends[-1])

    return encode


def write_token_files(docs: DataFrame, path: str, contents: str, end_id: int = END_ID) -> None:
    """Writes the ids of ``docs`` (doc_id, text) by the tokenizer file
    ``contents`` into the new folder ``path``.

    The tokenizer must drop white space, so that words can be encoded apart.
    """
    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(_encoded(contents, end_id), SCHEMA)
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.create.index", "true")
        .option("compression", "snappy")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) with ``start`` counted over all files."""
    rows = spark.read.schema(SCHEMA).orc(path)
    totals = rows.groupBy("segment").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("segment", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    # One row a file, so it fits every task; the ids stay where they are read.
    return rows.join(F.broadcast(offsets), "segment").select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids")


def with_checksum(tokens: DataFrame) -> DataFrame:
    """``tokens`` with the unsigned CRC-32 of each row's ids, as little-endian 32-bit integers, for ``ids``."""

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            values, ends = lists.values.to_numpy(zero_copy_only=False).view("<u4"), lists.offsets.to_numpy()
            sums = [zlib.crc32(values[i:j]) for i, j in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return tokens.mapInArrow(checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_digest(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Writes all documents as token files and returns each one's place, length and checksum as read back."""
    path = new_work_dir(spark, "tokens")
    write_token_files(table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json", tokenizers))
    return with_checksum(read_token_files(spark, path))
